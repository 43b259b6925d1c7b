"""Tests for physical plan structure and for options that no query uses by default."""

import re

import pytest

from hearthline.plans import descriptions, formula_models, loading, scrape_files
from hearthline.queries import cleaning, market, valuation
from hearthline.sources.snapshot import Snapshot
from tests.builders import frame, table
from tests.helpers import assert_same_rows, final_plan, collect_tuples, utc


@pytest.fixture
def small(data_root) -> str:
    return str(data_root / "sf0.001")


def test_daily_net_flow_prunes_columns_and_pushes_down_status_filter(
    spark, small, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = final_plan(market.daily_net_flow(spark, small))
    scans = {
        tuple(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    }
    assert scans == {
        ("row_no", "prop_id", "datetime", "status", "price"),
        ("row_no", "prop_id", "loc_bin", "prop_type"),
    }
    assert re.search(r"PushedFilters: \[.*In\(status", plan)


def test_line_repair_runs_once_without_python_udfs(spark, small):
    plan = final_plan(cleaning.parse_text_fields(spark, small))
    assert plan.count("(?=https)") == 1
    assert "Python" not in plan


def test_vocabulary_aggregates_by_word_only(spark):
    texts = [
        (1, "Sun, sun and SUN by the sea"),
        (1, "A later row is not counted"),
        (2, "The sea, the sea, the sun"),
    ]
    texts += [
        (3, "a stub"),
        (4, None),
        (5, "-" * 30),
        (None, "A row that belongs to no listing"),
    ]
    properties = table(
        spark,
        "listing_properties",
        [{"prop_id": id, "description": text} for id, text in texts],
    )
    lexicon = frame(
        spark,
        "word string, sentiment string",
        [("sun", "trust"), ("sun", "joy"), ("sun", "joy")],
    )
    words = descriptions.vocabulary(properties, lexicon)
    assert set(
        re.findall(
            r"Aggregate\(keys?=\[(.*?)\]", re.sub(r"#\d+L?", "", final_plan(words))
        )
    ) == {"word"}
    assert collect_tuples(words) == [
        ("and", 1, 1, "filler"),
        ("by", 1, 1, "filler"),
        ("sea", 3, 2, "filler"),
        ("sun", 4, 2, "joy,trust"),
        ("the", 4, 2, "filler"),
    ]


def test_large_backlog_falls_back_to_join_with_same_result(spark, small):
    lines = Snapshot(spark, small)["scrape_lines"]
    filtered, joined = (
        scrape_files.filter_pending_lines(
            lines, scrape_files.build_file_manifest(lines), limit
        )
        for limit in (1000, 2)
    )
    assert "In(source_file" in final_plan(filtered) and "Join" in final_plan(joined)
    assert_same_rows(filtered, joined)


def test_last_update_defaults_to_latest_and_supports_most_frequent(spark):
    times = [utc("2020-09-01"), utc("2020-09-01"), utc("2020-09-02")]
    properties = table(
        spark,
        "listing_properties",
        [{"prop_id": 1, "last_update": time} for time in times],
    )
    listings = properties.withColumnRenamed("last_update", "datetime")
    assert collect_tuples(loading.aggregate_properties(listings), "last_update") == [
        (times[2],)
    ]
    assert collect_tuples(
        loading.aggregate_properties(listings, "most_frequent"), "last_update"
    ) == [(times[0],)]


def test_holdout_split_depends_on_seed_not_partitioning(spark, small):
    features = valuation.formula_model_features(spark, small)
    baseline, repartitioned, reseeded = (
        collect_tuples(
            formula_models.predict_holdout(df, 0.5, seed), "row_no", "split_set"
        )
        for df, seed in [(features, 1), (features.repartition(5), 1), (features, 2)]
    )
    assert baseline == repartitioned != reseeded


@pytest.mark.parametrize("fraction", [0.49, 1.01])
def test_predict_holdout_rejects_out_of_range_training_fraction(spark, fraction):
    with pytest.raises(ValueError, match="between 0.5 and 1"):
        formula_models.predict_holdout(spark.range(1), fraction)
