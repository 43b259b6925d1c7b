"""Price alerts from the stream of readings, with each listing's last price in Spark's state store.

The data is skewed: a featured listing can account for a third of a micro-batch, so its readings are never
shuffled to a single task. Each task pre-aggregates to the latest reading per listing, which updates the state.
The previously stored reading is emitted and unioned with the batch, which is then sorted by range partitioning.
"""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, shiftright
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from hearthline.operators.ordering import with_preceding_max
from hearthline.plans.prices import filter_valid_price_changes
from hearthline.schemas import DOUBLE, LONG, STRING, TIMESTAMP, struct
from hearthline.sources.location import Location
from hearthline.sources.scratch import materialize
from hearthline.sources.tables import Table
from hearthline.streaming.job import StreamJob

PRICED_READING_SCHEMA = struct(
    row_no=LONG, prop_id=LONG, datetime=TIMESTAMP, status=STRING, price=DOUBLE
)
PRICE_ALERTS_SCHEMA = struct(
    PRICED_READING_SCHEMA, previous_price=DOUBLE, price_change=DOUBLE
)

LAST_PRICE_SCHEMA = struct(prop_id=LONG, micros=LONG, price=DOUBLE)
PRICE_STATE_SCHEMA = "prop_id array<bigint>, micros array<bigint>, price array<double>"

# Listing IDs are contiguous, and IDs that differ only in this many low bits share one state row. This caps
# each row at 256 listings and avoids a Python call per listing.
STATE_BUCKET_BITS = 8


def price_alerts(readings: DataFrame, folder: Location) -> StreamJob:
    """Build a job that appends an alert whenever a listing's latest reading changes its price by a plausible amount.

    A reading is accepted only if its event time is later than that of all previously received readings for
    the listing, so alerts are never retracted. A micro-batch accesses only the state of its own listings.
    """
    alerts = Table(folder / "alerts", PRICE_ALERTS_SCHEMA)
    valid_readings = readings.where(
        "prop_id IS NOT NULL AND datetime IS NOT NULL AND price > 0"
    ).select(*PRICED_READING_SCHEMA.names)
    previous_readings = (
        valid_readings.selectExpr(
            "prop_id", "unix_micros(datetime) AS micros", "price", "row_no"
        )
        .mapInPandas(
            lambda batches: map(_get_latest_readings, batches),
            struct(LAST_PRICE_SCHEMA, row_no=LONG),
        )
        .withColumn("block", shiftright("prop_id", STATE_BUCKET_BITS))
        .groupBy("block")
        .applyInPandasWithState(
            _swap_last_prices,
            LAST_PRICE_SCHEMA,
            PRICE_STATE_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )
        .selectExpr(
            "prop_id",
            "timestamp_micros(micros) AS datetime",
            "price",
            "false AS arrived",
        )
    )

    def process_batch(batch: DataFrame, tag: str) -> None:
        # Break event-time ties by earliest arrival, since that is the reading that was accepted.
        ranking_key = expr(
            "struct(datetime, NOT arrived AS known, ~row_no AS earliness, price)"
        )
        accepted_readings = (
            with_preceding_max(
                materialize(batch, folder.spark),
                ["prop_id"],
                ["arrived", "row_no"],
                ranking_key,
                "before",
            )
            .where("arrived AND (before IS NULL OR datetime > before.datetime)")
            .selectExpr(*PRICED_READING_SCHEMA.names, "before.price AS previous_price")
        )
        alerts.append(
            filter_valid_price_changes(accepted_readings).where("price_change != 0"),
            tag,
        )

    combined_readings = valid_readings.withColumn("arrived", lit(True)).unionByName(
        previous_readings, allowMissingColumns=True
    )
    return StreamJob(combined_readings, folder, process_batch, alerts.read)


def _get_latest_readings(readings: pd.DataFrame) -> pd.DataFrame:
    return readings.sort_values(
        ["micros", "row_no"], ascending=[False, True]
    ).drop_duplicates("prop_id")


def _swap_last_prices(
    _block: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Emit the stored prices of listings with new readings, then update the state with each listing's latest price."""
    latest_prices = None
    for readings in arrivals:
        latest_prices = _get_latest_readings(pd.concat([latest_prices, readings]))
    latest_prices = latest_prices[LAST_PRICE_SCHEMA.names]
    if state.exists:
        stored_prices = pd.DataFrame(
            dict(zip(LAST_PRICE_SCHEMA.names, state.get, strict=True))
        )
        yield stored_prices[stored_prices.prop_id.isin(latest_prices.prop_id)]
        latest_prices = pd.concat([stored_prices, latest_prices]).sort_values(
            "micros", ascending=False, kind="stable"
        )
    state.update(
        tuple(latest_prices.drop_duplicates("prop_id").to_dict("list").values())
    )
