"""Compute the price per square foot across the city on a regular lattice."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, expr, try_divide, when

from hearthline.operators.keys import lookup_join
from hearthline.operators.surface import fit_loess_surface
from hearthline.plans import market
from hearthline.sources.workspace import StoreState

# Fraction of all readings used in each node's local fit.
LOESS_SPAN = 0.1

# Rates at or above the threshold are data errors. Fitted rates outside the range are based on too few homes.
RATE_OUTLIER_THRESHOLD = 1000
VALID_FIT_RANGE = (100, 750)
BAND_WIDTH = 50


class Lattice(NamedTuple):
    """A square grid anchored at its south-west corner, in integer microdegrees so that binning is exact."""

    west: int = -63_800_000
    south: int = 44_450_000
    step: int = 2000
    side: int = 201

    def holds(self) -> str:
        """Return a SQL predicate that checks whether ``lon`` and ``lat`` are within the bounding box."""
        extent = self.step * (self.side - 1)
        origin = {"lon": self.west, "lat": self.south}
        return " AND ".join(
            f"{axis} BETWEEN {start / 1e6}D AND {(start + extent) / 1e6}D"
            for axis, start in origin.items()
        )

    def nearest_node(self) -> list[str]:
        """Return SQL expressions that map ``lon`` and ``lat`` to the nearest node's ``ix`` and ``iy``."""
        axes = [("ix", "lon", self.west), ("iy", "lat", self.south)]
        return [
            f"int(floor((round({axis} * 1e6) - {start}) / {self.step} + 0.5)) AS {index}"
            for index, axis, start in axes
        ]

    def coordinates(self) -> list[str]:
        """Return SQL expressions that convert ``ix`` and ``iy`` to ``lon`` and ``lat``."""
        return [
            f"({self.west} + {self.step} * ix) / 1e6 AS lon",
            f"({self.south} + {self.step} * iy) / 1e6 AS lat",
        ]

    def nodes(self, spark: SparkSession) -> DataFrame:
        indices = spark.range(self.side**2).selectExpr(
            f"int(id DIV {self.side}) AS ix", f"int(id % {self.side}) AS iy"
        )
        return indices.selectExpr("*", *self.coordinates())


def located_rates(
    store: StoreState, lattice: Lattice, states: DataFrame | None = None
) -> DataFrame:
    """Return the price per square foot of total area for geocoded readings within the lattice, excluding outliers.

    Most readings repeat a price, so they are aggregated by listing and price before the join, with the count in ``n``.
    Pass ``states`` from ``get_listing_states`` for the same store to skip the aggregation and join.
    """
    if states is None:
        geocoded = market.with_coordinates(
            market.get_metro_listings(store.properties),
            store.properties,
            store.geocodes,
        )
        prices = (
            store.updates.where("datetime IS NOT NULL")
            .groupBy("prop_id", "price")
            .agg(expr("count(*) AS n"))
        )
        states = lookup_join(prices, geocoded, ["prop_id"], "inner")
    in_bounds = states.where(f"osm_id IS NOT NULL AND {lattice.holds()}")
    rates = in_bounds.withColumn("rate", try_divide("price", "sqft_tla"))
    return rates.where(col("rate") < RATE_OUTLIER_THRESHOLD).select(
        "prop_id", "lon", "lat", "rate", "n"
    )


def mean_rate_per_cell(store: StoreState, lattice: Lattice = Lattice()) -> DataFrame:
    """Bin readings by nearest node and compute the mean rate for each cell."""
    return (
        located_rates(store, lattice)
        .groupBy(*map(expr, lattice.nearest_node()))
        .agg(
            expr("sum(n) AS n_points"),
            count_distinct("prop_id").alias("n_listings"),
            expr("sum(n * rate) / sum(n) AS mean_rate"),
        )
        .selectExpr(
            "ix", "iy", *lattice.coordinates(), "n_points", "n_listings", "mean_rate"
        )
    )


def price_surface(
    store: StoreState,
    lattice: Lattice = Lattice(),
    span: float = LOESS_SPAN,
    states: DataFrame | None = None,
) -> DataFrame:
    """Compute each node's smoothed rate and contour band. Both are null if the fit is outside ``VALID_FIT_RANGE``."""
    nodes = lattice.nodes(store.updates.sparkSession)
    return (
        fit_loess_surface(
            located_rates(store, lattice, states),
            nodes,
            ["lon", "lat"],
            "rate",
            span,
            count="n",
        )
        .withColumn(
            "per_sqft", when(col("fitted").between(*VALID_FIT_RANGE), col("fitted"))
        )
        .selectExpr(
            "ix",
            "iy",
            "lon",
            "lat",
            "per_sqft",
            f"int(floor(per_sqft / {BAND_WIDTH}) * {BAND_WIDTH}) AS band",
        )
    )
