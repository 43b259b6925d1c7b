"""Tests that jobs reuse intermediate results across steps without changing the output for dirty data."""

import re
from pathlib import Path

from hearthline.jobs.report import build_report, read_report
from hearthline.plans import flow, heat_map, identity, market, valuation
from hearthline.sources.scratch import materialize
from hearthline.sources.snapshot import DEFAULT_AS_OF
from hearthline.sources.workspace import StoreState
from hearthline.streaming.ingest import drain_drop_folder
from tests.builders import frame, line, table
from tests.helpers import assert_same_rows, final_plan, collect_tuples, utc
from tests.jobs.test_batch_jobs import write_scrape_files


def get_scanned_columns(plans: list[str], table_name: str) -> list[set[str]]:
    """Return the columns read by each scan of a table, omitting count-only scans, which read no columns."""
    matches = re.findall(
        rf"FileScan parquet \[([^\]]+)\].*/{table_name}\b", "\n".join(plans)
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in matches]


def make_dirty_store(spark) -> StoreState:
    """Build a synthetic store with null keys, duplicate keys and an out-of-order update."""
    defaults = {
        "loc_bin": "Dartmouth",
        "prop_type": "Single Family",
        "sqft_mla": 1000,
        "sqft_tla": 1000,
    }
    listings = [
        {"prop_id": 1, "pid": 7, "address": "5 Elm"},
        {"prop_id": 1, "pid": 8, "address": "6 Elm"},
    ]
    listings += [
        {"prop_id": 2},
        {"prop_id": 3, "address": "5 Elm", "prop_type": None},
        {"address": "5 Elm"},
    ]
    update_values = [
        (1, 3, "For Sale", 4e5),
        (1, 2, "For Sale", 4e5),
        (1, 2, "For Sale", 4e5),
        (1, None, "For Sale", 4e5),
    ]
    update_values += [
        (1, 4, None, 4e5),
        (1, 5, "For Sale", None),
        (2, 3, "Sold", 3e5),
        (3, 3, "Sold", 2e5),
    ]
    update_values += [
        (None, 3, "Sold", 3e5),
        (9, 3, "Sold", 3e5),
        (2, 2, "Pending", 3e5),
    ]
    updates = [
        {
            "prop_id": prop_id,
            "datetime": day and utc(f"2020-09-0{day}"),
            "status": status,
            "price": price,
        }
        for prop_id, day, status, price in update_values
    ]
    geocodes = [("5 Elm", 44.6), ("5 Elm", 44.7), (None, 44.5)]
    return StoreState(
        table(spark, "listing_updates", updates),
        table(
            spark, "listing_properties", [defaults | listing for listing in listings]
        ),
        table(
            spark,
            "geocodes",
            [
                {"address": address, "lat": lat, "lon": -63.6, "osm_id": 1}
                for address, lat in geocodes
            ],
        ),
    )


def test_materialized_states_produce_same_events_valuation_rows_and_rates(spark):
    store = make_dirty_store(spark)
    lattice = heat_map.Lattice()
    states = materialize(market.get_listing_states(*store))

    events = market.events(store.updates, store.properties, states)
    assert collect_tuples(events, "row_no") == [(2,), (6,), (7,), (11,)]
    assert_same_rows(events, market.events(store.updates, store.properties))

    valuation_df = valuation.valuation_rows(*store, states=states)
    assert collect_tuples(valuation_df, "row_no", "datetime", "lat") == [
        (1, utc("2020-09-03"), 44.6),
        (7, utc("2020-09-03"), None),
    ]
    assert_same_rows(valuation_df, valuation.valuation_rows(*store))

    for precomputed_states in (states, None):
        rates = (
            heat_map.located_rates(store, lattice, precomputed_states)
            .groupBy("prop_id", "lat", "rate")
            .sum("n")
        )
        assert collect_tuples(rates) == [(1, 44.6, 400.0, 4), (3, 44.6, 200.0, 1)]


def test_report_merges_and_joins_updates_once(spark, workspace, written_plans):
    store = make_dirty_store(spark)
    for store_table, df in zip(
        [workspace.updates, workspace.properties, workspace.geocodes],
        store,
        strict=True,
    ):
        store_table.replace(df)
    assert collect_tuples(
        build_report(workspace, DEFAULT_AS_OF), "n_updates", "n_properties"
    ) == [(11, 5)]

    scan_counts = {
        store_table.name: len(get_scanned_columns(written_plans, store_table.name))
        for store_table in workspace.store_tables
    }
    assert scan_counts == {"listing_updates": 1, "listing_properties": 2, "geocodes": 1}
    assert get_scanned_columns(
        written_plans, "daily_status_flow"
    ) and get_scanned_columns(written_plans, "weekly_status_flow")
    events = market.events(store.updates, store.properties)
    assert_same_rows(
        read_report(workspace, "daily_net_flow"), flow.daily_net_flow(events)
    )
    assert_same_rows(
        read_report(workspace, "weekly_net_flow"),
        flow.weekly_net_flow(events, DEFAULT_AS_OF),
    )


def test_reading_assigned_ids_does_not_rescan_store(spark, workspace):
    existing_rows = [
        {"prop_id": 7, "address": "5 Elm"},
        {"prop_id": 4, "address": "5 Elm"},
        {"address": "6 Elm"},
    ]
    scraped_rows = [("b", "5 Elm"), ("b", "6 Elm"), ("b", "6 Elm"), ("a", None)]
    schema = "source_file string, address string, mls_no bigint, unit string"
    listings = frame(spark, schema, [(*row, None, None) for row in scraped_rows])
    empty_store_ids = identity.assign_property_ids(
        listings, workspace.properties.read()
    )
    assert collect_tuples(empty_store_ids, "address", "prop_id") == [
        ("5 Elm", 2),
        ("6 Elm", 3),
        (None, 1),
    ]

    properties = workspace.properties.replace(
        table(spark, "listing_properties", existing_rows)
    )
    ids = identity.assign_property_ids(listings, properties)
    assert collect_tuples(ids, "address", "prop_id", "n_lines") == [
        ("5 Elm", 4, 1),
        ("6 Elm", 9, 2),
        (None, 8, 1),
    ]
    assert final_plan(ids).count("FileScan") == 1 and "Subquery" not in final_plan(ids)


def test_drain_computes_line_numbers_only_for_batches_with_rejects(
    workspace, written_plans
):
    # Synthetic scrape runs. The second has a blank line, a duplicate and a deliberately malformed line.
    clean_file = "listings_202009040.csv"
    dirty_file = "listings_202009041.csv"
    write_scrape_files(
        workspace,
        {
            clean_file: [line(), line(mls=None)],
            dirty_file: ["", line(), "junk", "junk"],
        },
    )
    summary = drain_drop_folder(workspace, max_files=1)
    assert collect_tuples(summary, "source_file", "n_lines", "n_updates_added") == [
        (clean_file, 2, 1),
        (dirty_file, 4, 0),
    ]
    assert collect_tuples(
        workspace.rejected_lines.read(), "source_file", "line_id"
    ) == [(dirty_file, 1), (dirty_file, 3), (dirty_file, 4)]
    assert sum("last_slot" in plan for plan in written_plans) == 1


def test_inventory_parses_each_path_once_and_sums_line_counts_across_parts(workspace):
    Path(workspace.drop_folder.location.path, "listings_202009040.csv").mkdir(
        parents=True
    )
    parts = {
        "listings_202009040.csv/part-0": ["a", ""],
        "listings_202009040.csv/part-1": ["a"],
    }
    write_scrape_files(
        workspace, parts | {"listings_202009041.csv": [], "a+b c.txt": ["a", "a"]}
    )
    files = workspace.drop_folder.inventory().select("source_file", "n_lines")
    assert collect_tuples(files) == [
        ("a+b c.txt", 2),
        ("listings_202009040.csv", 3),
        ("listings_202009041.csv", 0),
    ]
    assert "regexp_extract" not in final_plan(files).rpartition("partial_count")[2]
