"""Streaming jobs over listing readings. Each stores its checkpoint and tables in its own ``folder``.

Readings can arrive months late and must still be included, so no watermarks are used. State is one
row per key, and rows are partially aggregated before the shuffle, so a hot key (such as a featured
listing with a third of all readings) does not cause skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hearthline.functions.dates import utc_date
from hearthline.operators.keys import anti_join, first_per_key, filter_by_key_ranges
from hearthline.plans import market
from hearthline.schemas import DOUBLE, LONG, READING_SCHEMA, STRING, TIMESTAMP, struct
from hearthline.sources.location import Location
from hearthline.sources.scratch import materialize
from hearthline.sources.tables import Table
from hearthline.streaming.job import ChangeLog, StreamJob
from hearthline.vocabulary import FOR_SALE

UNIQUE_READINGS_SCHEMA = struct(
    struct(update_id=LONG, row_no=LONG, prop_id=LONG),
    READING_SCHEMA,
    source_file=STRING,
)
EVENTS_SCHEMA = struct(
    row_no=LONG,
    prop_id=LONG,
    status=STRING,
    price=DOUBLE,
    loc_bin=STRING,
    first_seen=TIMESTAMP,
    last_seen=TIMESTAMP,
    n_readings=LONG,
)


def unique_readings(readings: DataFrame, folder: Location) -> StreamJob:
    """Deduplicate readings by update id, keeping the first arrival and dropping null ids.

    Each batch is anti-joined against the output table and reads only the id ranges it touches.
    Holding every id in streaming state instead would make the state as large as the full history.
    """
    output_table = Table(
        folder / "readings", UNIQUE_READINGS_SCHEMA, sorted_by="update_id"
    )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        existing_df = filter_by_key_ranges(output_table.read(), batch_df, "update_id")
        output_table.append(
            anti_join(
                first_per_key(batch_df, ["update_id"], ["row_no"]),
                existing_df,
                ["update_id"],
            ),
            tag,
        )

    return StreamJob(
        readings.where("update_id IS NOT NULL"),
        folder,
        process_batch,
        output_table.read,
    )


def status_counts(readings: DataFrame, folder: Location) -> StreamJob:
    """Maintain daily and weekly reading counts per status."""
    counts_df = (
        readings.where("datetime IS NOT NULL AND status IS NOT NULL")
        .withColumn("day", utc_date("datetime"))
        .selectExpr(
            "stack(2, 'day', day, 'week', trunc(day, 'week')) AS (period_kind, period_start)",
            "status",
        )
        .groupBy("period_kind", "period_start", "status")
        .agg(expr("count(*) AS n"))
    )
    change_log = ChangeLog(
        folder / "counts", counts_df.schema, ["period_kind", "period_start", "status"]
    )
    return StreamJob(counts_df, folder, change_log.append, change_log.current, "update")


def current_listings(readings: DataFrame, folder: Location) -> StreamJob:
    """Maintain each listing's latest status and price. A late reading never overwrites a newer one."""
    listings_df = (
        readings.where(
            "prop_id IS NOT NULL AND datetime IS NOT NULL AND status IS NOT NULL"
        )
        .groupBy("prop_id")
        .agg(
            expr("max(struct(datetime, row_no, status, price)) AS latest"),
            expr("min(datetime) AS first_seen"),
        )
        .selectExpr(
            "prop_id",
            "latest.*",
            f"latest.status = '{FOR_SALE}' AS is_open",
            "first_seen",
        )
        .select(
            "prop_id", "row_no", "datetime", "status", "price", "is_open", "first_seen"
        )
    )
    change_log = ChangeLog(folder / "listings", listings_df.schema, ["prop_id"])
    return StreamJob(
        listings_df, folder, change_log.append, change_log.current, "update"
    )


def market_events(
    readings: DataFrame, folder: Location, properties: DataFrame
) -> StreamJob:
    """Maintain first-seen and last-seen timestamps for each status and price, correcting them when late data arrives."""
    known_type_df = market.get_metro_listings(properties).where("prop_type IS NOT NULL")
    listings_df = materialize(known_type_df.select("prop_id", "loc_bin"))
    events_df = (
        readings.where(
            "prop_id IS NOT NULL AND datetime IS NOT NULL AND status IS NOT NULL"
        )
        .groupBy(*market.STATE_KEYS)
        .agg(
            expr("min(struct(datetime AS first_seen, row_no)) AS earliest"),
            expr("max(datetime) AS last_seen"),
            expr("count(*) AS n_readings"),
        )
        .select(*market.STATE_KEYS, "earliest.*", "last_seen", "n_readings")
    )
    change_log = ChangeLog(folder / "events", EVENTS_SCHEMA, market.STATE_KEYS)

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        # Skew join optimization is unavailable in a stateful stream's session, so run the join in the caller's session.
        change_log.append(
            market.join_listings(materialize(batch_df, folder.spark), listings_df), tag
        )

    return StreamJob(events_df, folder, process_batch, change_log.current, "update")
