"""Build the tables for the market report."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from hearthline.functions.dates import as_utc, time_of_day, utc_date, wording
from hearthline.plans import (
    flow,
    heat_map,
    listing_tables,
    market,
    prices,
    sales,
    valuation,
)
from hearthline.session import run_concurrently
from hearthline.sources.location import Location
from hearthline.sources.scratch import materialize, scratch_scope
from hearthline.sources.tables import FULL
from hearthline.sources.workspace import StoreState, Workspace

HEADER = "header"

# Listing state columns needed by the events, the valuation and the heat map, in addition to the model attributes.
STATE_COLUMNS = """prop_id status price n datetime row_no stored_datetime stored_row_no mls_no pid address unit loc_bin
    area postal_first prop_type list_date sqft_mla sqft_tla assessment assessment_year lat lon osm_id""".split()


def build_report(
    workspace: Workspace, as_of: datetime, street: str = listing_tables.WATCHED_STREET
) -> DataFrame:
    """Write a new edition of the report and return its header.

    All tables are built from the same store state. The edition is committed only after its last
    table is written, so readers never see a mix of editions.
    """
    spark = workspace.spark
    store = workspace.store_state()

    def write_edition(edition: Location) -> None:
        states = materialize(
            market.get_listing_states(*store).select(
                *STATE_COLUMNS, *valuation.MODEL_ATTRIBUTES
            )
        )
        run_concurrently(
            spark,
            partial(_write_valuations, edition, store, states, as_of, street),
            partial(_write_market, edition, store, states, as_of),
            partial(
                _write,
                edition,
                "price_surface",
                partial(heat_map.price_surface, store, states=states),
            ),
        )

    with scratch_scope(spark):
        workspace.report.commit(FULL, write_edition)
    return read_report(workspace, HEADER)


def read_report(workspace: Workspace, table_name: str) -> DataFrame:
    """Read a table from the latest committed edition of the report."""
    edition = workspace.report.latest()
    if edition is None:
        raise FileNotFoundError(f"no report has been built in {workspace.root}")
    return workspace.spark.read.parquet((edition.location / table_name).path)


def _write(
    edition: Location, name: str, plan: Callable[..., DataFrame], *arguments: object
) -> DataFrame:
    df, path = plan(*arguments), (edition / name).path
    df.write.parquet(path)
    return edition.spark.read.schema(df.schema).parquet(path)


def _write_market(
    edition: Location, store: StoreState, states: DataFrame, as_of: datetime
) -> None:
    """Write the tables derived from market events, which are filtered from the materialized ``states``."""
    events = market.events(store.updates, store.properties, states)
    write = partial(_write, edition)

    def write_daily_flows() -> None:
        counts = write("daily_status_flow", flow.daily_status_flow, events)
        write("daily_net_flow", flow.daily_net_flow, events, counts)

    def write_weekly_flows() -> None:
        counts = write("weekly_status_flow", flow.weekly_status_flow, events)
        write("weekly_net_flow", flow.weekly_net_flow, events, as_of, counts)

    def write_price_changes() -> None:
        changes = write("price_changes", prices.price_changes, events)
        write("recent_price_change", prices.recent_change, changes, as_of)
        write("price_change_smooth", prices.change_curves, changes)

    run_concurrently(
        edition.spark,
        write_price_changes,
        lambda: write(
            "days_to_sale_weekly_box",
            sales.weekly_box,
            write("days_to_sale", sales.days_to_sale, events),
        ),
        lambda: write("price_area_points", prices.price_area_points, events),
        lambda: write("price_area_fits", prices.price_area_fits, events),
        lambda: write("rate_trend_smooth", prices.rate_trends, events),
        write_daily_flows,
        write_weekly_flows,
        lambda: write("assessment_ratio_bands", sales.assessment_bands, events),
        lambda: write("latest_sold_histories", sales.latest_histories, events),
        lambda: write(HEADER, _build_header, store, events, as_of),
    )


def _write_valuations(
    edition: Location,
    store: StoreState,
    states: DataFrame,
    as_of: datetime,
    street: str,
) -> None:
    """Compute the listing valuations once and write the tables derived from them."""
    valuations = materialize(valuation.get_report_listings(store, states))
    write = partial(_write, edition)
    run_concurrently(
        edition.spark,
        lambda: write(
            "peninsula_latest_listings", listing_tables.peninsula_latest, valuations
        ),
        lambda: write(
            "top_value_outliers", listing_tables.value_outliers, valuations, as_of
        ),
        lambda: write(
            "street_watch_listings", listing_tables.street_watch, valuations, street
        ),
    )


def _build_header(store: StoreState, events: DataFrame, as_of: datetime) -> DataFrame:
    """Return one row with the store's row counts, the new event count and the formatted report timestamp."""
    report_time = lit(as_utc(as_of))
    new_events = flow.filter_since_yesterday(events, as_of).selectExpr(
        "count(*) AS new_today"
    )
    return new_events.select(
        store.updates.selectExpr("count(*)").scalar().alias("n_updates"),
        store.properties.selectExpr("count(*)").scalar().alias("n_properties"),
        "new_today",
        wording(time_of_day(report_time), utc_date(report_time)).alias("updated_text"),
    )
