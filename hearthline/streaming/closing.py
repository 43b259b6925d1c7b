"""Finalize daily aggregates from an unbounded stream of readings, using bounded state.

Spark advances the watermark only between micro-batches and silently drops late rows, so the work is split across
two streams. The first checks each reading against the maximum event time of all earlier arrivals, writes late
readings to a separate table, and forwards the rest. The second is a standard watermarked query that deduplicates
readings, expires old ids from state, and emits each daily window once. It never receives late data.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    expr,
    greatest,
    lit,
    timestamp_micros,
    unix_date,
    unix_micros,
    window,
)

from hearthline.functions.dates import utc_date
from hearthline.operators.keys import first_per_key
from hearthline.operators.ordering import with_preceding_max
from hearthline.schemas import DATE, DOUBLE, BOOLEAN, LONG, STRING, struct
from hearthline.session import run_concurrently
from hearthline.sources.location import Location
from hearthline.sources.scratch import materialize
from hearthline.sources.tables import Table
from hearthline.streaming.job import StreamChannel, StreamJob, append_output

WATERMARK_DELAY = timedelta(days=7)

MICROSECOND = timedelta(microseconds=1)
DAY_MICROS = timedelta(days=1) // MICROSECOND

# Spark's watermark starts at 1970, so event times are shifted forward by this many days to support dates from year 1.
EPOCH_OFFSET_DAYS = 719_163

CLOSED_DAYS_SCHEMA = struct(
    obs_date=DATE, status=STRING, n_accepted=LONG, n_replayed=LONG, mean_price=DOUBLE
)

# Each row is either a batch's first on-time reading per update id and day, or its count of on-time readings per day
# and status. Count rows (``is_tally``) use a row number as their ``id``, so they are never dropped as duplicates.
INTERMEDIATE_SCHEMA = struct(
    id=LONG,
    is_tally=BOOLEAN,
    obs_date=DATE,
    micros=LONG,
    status=STRING,
    price=DOUBLE,
    n_timely=LONG,
)


def close_days(
    readings: DataFrame, folder: Location, delay: timedelta = WATERMARK_DELAY
) -> StreamJob:
    """Append daily aggregates per status to the ``closed`` table exactly once, and late readings to the ``late`` table.

    Readings arrive in ``row_no`` order; those with a null update id, timestamp or status are ignored. A reading is
    late if an earlier arrival is at least ``delay`` newer. Otherwise it counts as a replay if its update id was
    already accepted for the same day. A day closes once a reading's event time is ``delay`` past the end of that
    day, after which only its late counts can change. The result is independent of micro-batch boundaries.
    """
    # Deduplication state retains an id for ``delay`` behind the watermark, which must cover the rest of its day.
    if delay < timedelta(days=1) or delay.microseconds:
        raise ValueError(
            f"the delay must be at least a day, in whole seconds, not {delay}"
        )
    spark = folder.spark
    delay_micros = delay // MICROSECOND
    valid_df = readings.dropna(subset=["update_id", "datetime", "status"])
    late_table = Table(folder / "late", valid_df.schema)
    max_time_table = Table(folder / "newest", struct(micros=LONG))
    channel = StreamChannel(folder / "handover", INTERMEDIATE_SCHEMA)
    closing_job = _build_day_closing_job(
        channel.stream,
        folder / "closer",
        Table(folder / "closed", CLOSED_DAYS_SCHEMA),
        delay,
    )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        if max_time_table.find(tag):
            return
        timestamped_df = batch_df.withColumn("micros", unix_micros("datetime"))
        prev_max_df = max_time_table.read()
        running_max_df = with_preceding_max(
            timestamped_df, [], ["row_no"], col("micros"), "before"
        )
        lag = greatest("before", prev_max_df.scalar()) - col("micros")
        flagged_df = materialize(
            running_max_df.withColumn(
                "is_late", coalesce(lag >= delay_micros, lit(False))
            ),
            spark,
        )
        run_concurrently(
            spark,
            lambda: late_table.append(
                flagged_df.where("is_late").select(*valid_df.columns), tag
            ),
            lambda: channel.put(
                _build_candidates_and_counts(flagged_df.where("NOT is_late")), tag
            ),
        )
        # The closing job processes each batch separately, so deduplication keeps the first arrival of each id.
        channel.pass_to(closing_job)
        # Update the maximum event time last: a retried batch must be compared with earlier batches, not with itself.
        max_time_table.replace(
            flagged_df.select("micros")
            .union(prev_max_df)
            .selectExpr("max(micros) AS micros"),
            tag,
        )

    def read_daily_metrics() -> DataFrame:
        day_end = (unix_date("obs_date") + 1).cast("bigint") * DAY_MICROS
        late_df = late_table.read().withColumn("obs_date", utc_date("datetime"))
        closed_day_late_df = late_df.where(
            day_end + delay_micros <= max_time_table.read().scalar()
        )
        late_counts_df = closed_day_late_df.groupBy("obs_date", "status").agg(
            expr("count(*) AS n_late")
        )
        count_cols = ["n_accepted", "n_replayed", "n_late"]
        daily_df = (
            closing_job.result()
            .join(late_counts_df, ["obs_date", "status"], "full")
            .fillna(0, count_cols)
        )
        return daily_df.select("obs_date", "status", *count_cols, "mean_price")

    return StreamJob(valid_df, folder, process_batch, read_daily_metrics)


def _build_candidates_and_counts(on_time_df: DataFrame) -> DataFrame:
    dated_df = on_time_df.withColumn("obs_date", utc_date("datetime"))
    deduped_df = first_per_key(dated_df, ["update_id", "obs_date"], ["row_no"])
    candidates_df = deduped_df.selectExpr(
        "update_id AS id",
        "false AS is_tally",
        *INTERMEDIATE_SCHEMA.names[2:-1],
        "0L AS n_timely",
    )
    agg_exprs = [
        "min(row_no) AS id",
        "true AS is_tally",
        "max(micros) AS micros",
        "count(*) AS n_timely",
    ]
    counts_df = dated_df.groupBy("obs_date", "status").agg(*map(expr, agg_exprs))
    return candidates_df.unionByName(counts_df, allowMissingColumns=True)


def _build_day_closing_job(
    intermediate_df: DataFrame, folder: Location, closed_table: Table, delay: timedelta
) -> StreamJob:
    agg_exprs = [
        "count_if(NOT is_tally) AS n_accepted",
        "sum(n_timely) AS n_timely",
        "avg(price) AS mean_price",
    ]
    daily_df = (
        intermediate_df.withColumn(
            "clock", timestamp_micros(col("micros") + EPOCH_OFFSET_DAYS * DAY_MICROS)
        )
        .withWatermark("clock", f"{delay // timedelta(seconds=1)} seconds")
        .dropDuplicatesWithinWatermark(["id", "is_tally", "obs_date"])
        .groupBy(window("clock", "1 day"), "status")
        .agg(*map(expr, agg_exprs))
        .withColumn("obs_date", date_sub(utc_date("window.start"), EPOCH_OFFSET_DAYS))
        .withColumn("n_replayed", expr("n_timely - n_accepted"))
    )
    return StreamJob(
        daily_df.select(*CLOSED_DAYS_SCHEMA.names),
        folder,
        partial(append_output, closed_table),
        closed_table.read,
    )
