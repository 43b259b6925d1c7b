"""Survival analysis of time on market, including listings that never sold.

Days to sale measured on completed sales alone is biased low, because it excludes delisted listings and those
that are still open (right-censored). These curves account for all three groups.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from hearthline.functions.dates import as_utc, utc_date
from hearthline.operators.survival import (
    cumulative_incidence_curves,
    with_outcome_probability,
)
from hearthline.plans import market
from hearthline.vocabulary import EXIT_STATUSES, FOR_SALE, PENDING, SOLD

SALE, DELISTING = "sold", "delisted"

HORIZON_DAYS = 30


def build_listing_spells(
    updates: DataFrame, properties: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each metro listing's spell on the market as known at ``as_of``, in days since its list date.

    A spell runs from the first for-sale or pending observation to the first exit, or is censored at ``as_of``.
    Listings that exited before being observed on the market are excluded. The first observation date replaces
    a list date that is missing or later.
    """

    def get_first_observation(statuses: list[str], alias: str) -> Column:
        return F.min(
            when(col("status").isin(statuses), struct("datetime", "row_no", "status"))
        ).alias(alias)

    as_of = as_utc(as_of)
    spell_bounds = (
        updates.where(col("datetime") <= as_of)
        .groupBy("prop_id")
        .agg(
            get_first_observation([FOR_SALE, PENDING], "entry"),
            get_first_observation(EXIT_STATUSES, "exit"),
        )
        .where("entry IS NOT NULL AND (exit IS NULL OR entry < exit)")
    )
    first_seen = utc_date("entry.datetime")
    start_date = least("list_date", first_seen)
    return market.join_listings(
        spell_bounds, market.get_metro_listings(properties)
    ).select(
        "prop_id",
        "loc_bin",
        datediff(first_seen, start_date).alias("first_day"),
        datediff(
            coalesce(utc_date("exit.datetime"), lit(as_of.date())), start_date
        ).alias("last_day"),
        when(col("exit.status") == SOLD, SALE)
        .when(isnotnull("exit"), DELISTING)
        .alias("outcome"),
    )


def sale_incidence_curves(spells: DataFrame) -> DataFrame:
    """Estimate the shares of listings sold, delisted and still open by each day on the market, per location bin."""
    return cumulative_incidence_curves(spells, ["loc_bin"], [SALE, DELISTING])


def estimate_sale_probabilities(
    spells: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Estimate each open listing's probability of selling within ``horizon_days``, given its age and location bin.

    ``spells`` is read three times.
    """
    open_spells = with_outcome_probability(
        spells.where("outcome IS NULL"),
        sale_incidence_curves(spells),
        ["loc_bin"],
        SALE,
        horizon_days,
    )
    return open_spells.selectExpr(
        "prop_id",
        "loc_bin",
        "last_day AS days_listed",
        "n_precedents",
        "chance AS sale_chance",
    )
