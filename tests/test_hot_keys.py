"""Unsalted joins must let AQE apply skew join optimization when one key holds a third of the rows."""

import pytest
from pyspark.sql import DataFrame

from hearthline.operators.components import connected_components
from hearthline.plans import descriptions, formula_models, identity, pages, parsing
from tests.helpers import final_plan


@pytest.fixture(autouse=True)
def small_skew_thresholds(many_partitions, configure):
    thresholds = {
        "skewJoin.skewedPartitionThresholdInBytes": "5k",
        "advisoryPartitionSizeInBytes": "5k",
    }
    configure({f"spark.sql.adaptive.{name}": size for name, size in thresholds.items()})
    configure(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
    )


@pytest.fixture
def rows(spark):
    """Return a DataFrame factory whose column expressions can use a skewed ``key`` shared by a third of the rows."""

    def build_df(*column_exprs: str) -> DataFrame:
        skewed_df = spark.range(24_000, numPartitions=6).selectExpr(
            "id", "IF(id % 3 = 0, 1, id) AS key"
        )
        return skewed_df.selectExpr("xxhash64(id) AS row_no", *column_exprs)

    return build_df


def test_location_join_handles_skewed_postal_code(rows):
    listings = rows("string(key) AS postal", "'B3H' AS postal_first")
    postal_codes = rows("string(id) AS postal_code", "'Halifax' AS place_name")
    assert "skew=true" in final_plan(parsing.with_location(listings, postal_codes))


def test_retry_fetch_join_handles_skewed_url(rows):
    due_retries = rows(
        "string(id) AS url", "DATE'1970-01-01' AS retry_on", "'cutsheet' AS route"
    )
    fetches = rows("string(key) AS url", "timestamp_seconds(id) AS fetched_at")
    assert "skew=true" in final_plan(pages.match_retry_fetches(due_retries, fetches))


def test_still_for_sale_handles_skew_from_null_parcel_id(rows):
    features = rows(
        "nullif(key, 1) AS pid",
        "id AS mls_no",
        "timestamp_seconds(id) AS datetime",
        "'For Sale' status",
    )
    assert "skew=true" in final_plan(formula_models.still_for_sale(features))


def test_sentiment_shares_handles_skew_from_placeholder_parcel_id(spark, rows):
    exprs = [
        "'Condominium' AS prop_type",
        "'Dartmouth' AS loc_bin",
        "900 AS sqft_mla",
        "repeat('word ', 5) description",
    ]
    lexicon = spark.sql("SELECT 'word' AS word, 'joy' AS sentiment")
    assert "skew=true" in final_plan(
        descriptions.sentiment_shares(
            rows("key AS pid", "id AS price", *exprs), lexicon
        )
    )


def test_link_relistings_handles_skewed_address_and_component(rows, monkeypatch):
    def connected_components_spy(edges: DataFrame) -> DataFrame:
        plans.append(final_plan(edges))
        return connected_components(edges)

    plans = []
    monkeypatch.setattr(identity, "connected_components", connected_components_spy)
    listings = rows(
        "xxhash64(id) AS prop_id",
        "id AS mls_no",
        "'1' AS unit",
        "string(key) AS address",
        "id AS pid",
    )
    plans.append(final_plan(identity.link_relistings(listings)))
    assert ["skew=true" in plan for plan in plans] == [True, True]
