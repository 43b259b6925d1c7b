"""Tests for the contents, overwrite behavior and query plans of published tables."""

import pytest

from hearthline.jobs.publish import publish_store, read_published_histories
from tests.builders import table
from tests.helpers import final_plan, collect_tuples, utc


def test_histories_match_expected_values_and_rerun_replaces_tables(spark, workspace):
    states = [
        ("For Sale", 0.0),
        ("For Sale", 500.0),
        ("For Sale", 450.0),
        ("Pending", 1.0),
        ("For Sale", 460.0),
    ]
    states += [
        ("Sold", None),
        ("For Sale", 400.0),
        ("Sold", 380.0),
        ("For Sale", 10.0),
        ("Sold", 20.0),
    ]
    updates = [
        {
            "update_id": n,
            "prop_id": 1,
            "datetime": utc(f"2020-06-0{1 + n // 2}"),
            "status": status,
            "price": price,
        }
        for n, (status, price) in enumerate(states)
    ]
    invalid_updates = [
        updates[1] | {"price": 9.0},
        updates[1] | {"update_id": None},
        {"update_id": 99, "prop_id": 1},
    ]
    workspace.properties.replace(
        table(spark, "listing_properties", [{"prop_id": n} for n in (1, 1, 2, None)])
    )
    publish_store(workspace, "by_hand_", buckets=2)
    initial_histories = read_published_histories(spark, "by_hand_")

    workspace.updates.replace(
        table(spark, "listing_updates", updates + invalid_updates)
    )
    table_names = publish_store(workspace, "by_hand_", buckets=3)
    sold_row = (
        1,
        None,
        None,
        10,
        utc("2020-06-01"),
        utc("2020-06-05"),
        500,
        400,
        2,
        utc("2020-06-04"),
        380,
        0.95,
    )
    assert collect_tuples(read_published_histories(spark, "by_hand_")) == [
        sold_row,
        (2, None, None, 0, *[None] * 4, 0, *[None] * 3),
    ]
    assert collect_tuples(initial_histories, "n_readings") == [(0,), (0,)]
    assert [
        catalog_table.name
        for catalog_table in spark.catalog.listTables(pattern="by_hand_*")
    ] == table_names
    assert (
        spark.table(table_names[1]).columns == workspace.updates.read().columns
        and workspace.updates.read().count() == 13
    )


@pytest.mark.usefixtures("many_partitions")
def test_published_tables_join_without_shuffle_and_split_skewed_key_across_files(
    spark, workspace
):
    columns = [
        "id AS update_id",
        "IF(id % 3 = 0, 1, id % 2000) AS prop_id",
        "timestamp_seconds(id) AS datetime",
    ]
    source_updates = spark.range(30_000).selectExpr(
        "id AS row_no", *columns, "'For Sale' AS status", "1e6 - id AS price"
    )
    source_properties = spark.range(2000).selectExpr("id AS row_no", "id AS prop_id")
    for store_table, df in [
        (workspace.updates, source_updates),
        (workspace.properties, source_properties),
    ]:
        store_table.replace(
            store_table.read().unionByName(df, allowMissingColumns=True)
        )
    properties, updates = map(spark.table, publish_store(workspace, "default.large_"))

    histories = read_published_histories(spark, "default.large_")
    for plan in map(
        final_plan, [histories, updates.join(properties, "prop_id").select("price")]
    ):
        assert (
            "SortMergeJoin" in plan
            and "Bucketed: true" in plan
            and "Exchange" not in plan
        )
    assert collect_tuples(histories.where("prop_id = 1"), "n_readings", "n_cuts") == [
        (10_010, 10_009)
    ]
    assert (
        max(
            n
            for _, n in updates.where("prop_id = 1")
            .groupBy("_metadata.file_name")
            .count()
            .collect()
        )
        < 2000
    )


def test_publish_rejects_name_conflicts_and_invalid_prefixes(spark, workspace):
    spark.range(1).createOrReplaceTempView("taken_listing_updates")
    with pytest.raises(FileExistsError, match="taken_listing_updates"):
        publish_store(workspace, "taken_")
    with pytest.raises(ValueError, match="prefix"):
        publish_store(workspace, "two words")
