"""Test every query on empty tables, and the analysis queries on a snapshot with two listings."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from hearthline.queries.cross_check import has_sql
from tests.builders import table, write_snapshot
from tests.helpers import all_queries, assert_same_rows, by_sql, collect_dicts, utc
from tests.queries.conftest import QueryResults

ANALYSIS_QUERIES = [
    name
    for name, query in all_queries().items()
    if query.__module__.endswith(("market", "valuation"))
]
FIXED_ROW_COUNTS = {
    "daily_run": 6,
    "formula_model_quality": 4,
    "price_surface": 201**2,
    "valuation_backtest": 2,
}
FIXED_ROW_COUNTS |= {"tune_area_weight": 5}


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    with ThreadPoolExecutor(4) as pool:
        return QueryResults(
            spark, write_snapshot(tmp_path_factory.mktemp("empty"), {}), pool
        )


@pytest.fixture(scope="module")
def twins(spark, tmp_path_factory):
    """Return query results for two identical homes at the same address, one sold and one for sale."""
    home = {
        "address": "1 Elm Street",
        "loc_bin": "Dartmouth",
        "prop_type": "Condominium",
    }
    home |= {
        "sqft_mla": 1000.0,
        "sqft_tla": 1000.0,
        "bathrooms": 1.0,
        "building_age": 5.0,
        "parcel_size": 1.0,
    }
    home |= {"style": "Detached", "garage": "TRUE", "list_date": date(2020, 9, 1)}
    base_update = {"datetime": utc("2020-09-03 10:00:00")}
    rows_by_table = {
        "listing_properties": [
            home | {"prop_id": n, "pid": n, "mls_no": n} for n in (1, 2)
        ],
        "listing_updates": [
            base_update | {"prop_id": 1, "status": "Sold", "price": 300_000.0},
            base_update | {"prop_id": 2, "status": "For Sale", "price": 250_000.0},
        ],
        "geocodes": [
            {"address": "1 Elm Street", "lat": 44.65, "lon": -63.6, "osm_id": 1}
        ],
    }
    tables = {
        name: table(spark, name, rows).toArrow() for name, rows in rows_by_table.items()
    }
    with ThreadPoolExecutor(4) as pool:
        return QueryResults(
            spark,
            write_snapshot(tmp_path_factory.mktemp("twins"), tables),
            pool,
            ANALYSIS_QUERIES,
        )


@pytest.mark.parametrize("name", all_queries())
def test_empty_tables(empty, name):
    if name == "migrate_legacy_store":
        with pytest.raises(ValueError, match="has 0 rows"):
            empty.frame(name)
    elif has_sql(name):
        assert_same_rows(empty[name], by_sql(name, empty.data_dir))
    else:
        assert empty[name].num_rows == FIXED_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize("name", [name for name in ANALYSIS_QUERIES if has_sql(name)])
def test_analysis_query_matches_sql_on_two_listings(twins, name):
    assert_same_rows(twins[name], by_sql(name, twins.data_dir))


def test_single_sale_predicts_identical_listing_price_with_null_z_score(twins):
    scores = {"xsv": 50_000.0, "xsv_pct": 0.2, "xsv_z": None}
    listing = {"row_no": 2, "pid": 2}
    assert_same_rows(
        twins["value_open_listings"],
        [listing | {"price": 250_000.0, "pred_price": 300_000.0} | scores],
    )
    predictions = {
        "area": "Dartmouth",
        "price": 250_000.0,
        "complex_pred": 300_000.0,
        "simple_pred": 300_000.0,
    }
    assert_same_rows(twins["formula_price_models"], [listing | predictions | scores])
    assert twins["top_value_outliers"].num_rows == 0


def test_single_listing_forms_own_cluster_and_single_location_yields_null_surface(
    twins,
):
    assert collect_dicts(twins["listing_clusters"]) == [
        {"row_no": 2, "medoid_row_no": 2, "distance": 0.0}
    ]
    assert twins["listing_similarity_map"]["cluster"].to_pylist() == [1]
    assert twins["price_surface"]["per_sqft"].null_count == 201**2
