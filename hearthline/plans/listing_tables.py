"""Build the report's tables of valued listings. Parcels are deduplicated before any row limit is applied."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, desc, expr, isnotnull, lit, row_number

from hearthline.functions.addresses import peninsula_district, prepend_unit
from hearthline.functions.dates import as_utc, utc_date
from hearthline.functions.numbers import dollars
from hearthline.functions.text import shorten
from hearthline.operators.keys import first_per_key
from hearthline.vocabulary import PENINSULA

TABLE_ROWS = 15
PLACE_WIDTH = 16
RECENT_DAYS = 14
WATCHED_STREET = "Gladstone"


def _display_columns() -> list[Column | str]:
    place = coalesce(peninsula_district(col("postal_first")), "city")
    return [
        "row_no",
        "pid",
        utc_date("datetime").alias("scrape_date"),
        prepend_unit(col("unit"), col("street")).alias("street_label"),
        "url",
        shorten(place, PLACE_WIDTH).alias("place_label"),
        dollars(col("pred_price")).alias("pred_text"),
        dollars(col("price")).alias("price_text"),
        "sqft_mla",
        expr("try_cast(rint(100 * xsv_z) AS bigint) AS value_score"),
    ]


def _latest_first_order() -> list[Column | str]:
    return [desc("datetime"), "row_no"]


def _top_parcels(
    valued: DataFrame, order_by: list[Column | str], rows: int
) -> DataFrame:
    top = first_per_key(valued, ["pid"], order_by).orderBy(*order_by).limit(rows)
    return top.withColumn("sort_no", row_number().over(Window.orderBy(*order_by)))


def listing_table(valued: DataFrame) -> DataFrame:
    """Format every valued listing for display."""
    return valued.select(*_display_columns())


def peninsula_latest(valued: DataFrame, rows: int = TABLE_ROWS) -> DataFrame:
    """Return the peninsula parcels most recently observed at a new price."""
    latest = _top_parcels(
        valued.where(col("loc_bin") == PENINSULA), _latest_first_order(), rows
    )
    return latest.select("sort_no", *_display_columns())


def value_outliers(
    valued: DataFrame, as_of: datetime, rows: int = TABLE_ROWS
) -> DataFrame:
    """Return the recent listings with the lowest ('undervalued') and highest ('overvalued') ``xsv_z`` scores."""
    listed_after = as_utc(as_of).date() - timedelta(days=RECENT_DAYS)
    recent = valued.where(isnotnull("xsv_z") & (col("list_date") > listed_after))
    undervalued = _top_parcels(recent, ["xsv_z", "row_no"], rows).withColumn(
        "side", lit("undervalued")
    )
    overvalued = _top_parcels(recent, [desc("xsv_z"), "row_no"], rows).withColumn(
        "side", lit("overvalued")
    )
    return undervalued.unionByName(overvalued).select(
        "side", "sort_no", *_display_columns(), "xsv_z"
    )


def street_watch(valued: DataFrame, street: str = WATCHED_STREET) -> DataFrame:
    """Return the latest row for each parcel whose address contains ``street``, latest first."""
    latest = first_per_key(
        valued.where(col("address").contains(street)), ["pid"], _latest_first_order()
    )
    return latest.select(*_display_columns(), "datetime").orderBy(
        *_latest_first_order()
    )
