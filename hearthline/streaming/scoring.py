"""Score a stream of asking prices with a saved price model."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hearthline.operators.formulas import FormulaModel
from hearthline.plans import market
from hearthline.plans.formula_models import MAX_PRICE
from hearthline.schemas import DOUBLE, LONG, STRING, struct
from hearthline.sources.location import Location
from hearthline.sources.scratch import materialize
from hearthline.sources.tables import FULL, CommitFolder, Table
from hearthline.streaming.job import StreamJob
from hearthline.vocabulary import FOR_SALE

SCORED_READINGS_SCHEMA = struct(
    row_no=LONG, prop_id=LONG, area=STRING, price=DOUBLE, pred_price=DOUBLE
)


def save_model(model: FormulaModel, location: Location) -> None:
    """Save a model as the latest version in ``location``."""
    CommitFolder(location).commit(FULL, model.save)


def load_model(location: Location) -> FormulaModel:
    """Load the latest model version from ``location``."""
    latest_commit = CommitFolder(location).latest()
    if latest_commit is None:
        raise FileNotFoundError(f"no model has been saved in {location}")
    return FormulaModel.load(latest_commit.location)


def price_scoring(
    readings: DataFrame, folder: Location, properties: DataFrame, saved_model: Location
) -> StreamJob:
    """Append each asking price with its predicted price, for the homes the model covers.

    The model's features are listing attributes, so each listing is scored once, when the job is built.
    """
    predictions_df = load_model(saved_model).predict(
        market.filter_homes(market.get_metro_listings(properties)), "pred_price"
    )
    listings_df = materialize(predictions_df.select("prop_id", "area", "pred_price"))
    output_table = Table(folder / "scores", SCORED_READINGS_SCHEMA)

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        output_table.append(
            market.get_observations(batch_df, listings_df).select(
                *SCORED_READINGS_SCHEMA.names
            ),
            tag,
        )

    for_sale_df = readings.where(
        (col("status") == FOR_SALE) & (col("price") < MAX_PRICE)
    )
    return StreamJob(
        for_sale_df.select("row_no", "prop_id", "datetime", "price"),
        folder,
        process_batch,
        output_table.read,
    )
