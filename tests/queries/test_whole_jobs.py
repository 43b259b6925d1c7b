"""Test composite jobs against the individual queries they are built from."""

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from hearthline.jobs.report import build_report, read_report
from hearthline.jobs.restore import STORE_TABLES, create_scratch_workspace
from hearthline.sources.snapshot import DEFAULT_AS_OF, Snapshot
from tests.builders import write_snapshot
from tests.helpers import assert_same_rows, by_sql, collect_dicts

REPORT_TABLES = (
    """daily_net_flow daily_status_flow weekly_net_flow weekly_status_flow days_to_sale
    days_to_sale_weekly_box price_area_fits price_area_points rate_trend_smooth assessment_ratio_bands price_changes
    recent_price_change price_change_smooth latest_sold_histories price_surface peninsula_latest_listings
    top_value_outliers street_watch_listings""".split()
)


@pytest.fixture(scope="module")
def reported(spark, results):
    workspace = create_scratch_workspace(
        Snapshot(spark, results.data_dir), *STORE_TABLES
    )
    build_report(workspace, DEFAULT_AS_OF)
    return workspace


@pytest.mark.parametrize("name", REPORT_TABLES)
def test_report_table_matches_query_result(reported, results, name):
    assert_same_rows(read_report(reported, name), results[name], rel=1e-6)


def test_rebuilt_store_matches_migrated_store_with_all_files_loaded(results, tmp_path):
    migrated = {
        name: by_sql(f"migrate_{name.removeprefix('listing_')}", results.data_dir)
        for name in STORE_TABLES
    }
    has_property = pc.field("prop_id").isin(migrated["listing_properties"]["prop_id"])
    migrated["listing_updates"] = migrated["listing_updates"].filter(has_property)
    tables = {
        name: table.add_column(0, "row_no", pa.array(range(len(table))))
        for name, table in migrated.items()
    }
    tables |= {
        name: pq.read_table(f"{results.data_dir}/{name}.parquet")
        for name in ["gazetteer", "postal_codes"]
    }

    # The SQL statements load only pending files, so alias each file to a pending name, preserving sort order.
    files = sorted(
        results.by_sql("scrape_file_ledger")
        .query("file_state != 'ignored'")
        .source_file
    )
    aliases = {
        name: f"listings_{10**8 + index}.csv" for index, name in enumerate(files)
    }
    lines = [
        line
        for line in results.stored("scrape_lines")
        if line["source_file"] in aliases
    ]
    aliased_lines = pa.Table.from_pylist(
        [line | {"source_file": aliases[line["source_file"]]} for line in lines]
    )
    snapshot_dir = write_snapshot(tmp_path, tables | {"scrape_lines": aliased_lines})
    loaded = {
        name: by_sql(f"load_{name.removeprefix('listing_')}", snapshot_dir)
        for name in STORE_TABLES
    }
    properties, updates, geocodes = (
        collect_dicts(migrated[name]) + collect_dicts(loaded[name])
        for name in STORE_TABLES
    )

    property_by_id = {row["prop_id"]: row for row in properties}
    geocode_by_address = {row["address"]: row for row in geocodes}
    file_by_alias = dict(zip(aliases.values(), aliases, strict=True))
    expected = []
    for update in updates:
        property_row = property_by_id[update["prop_id"]]
        attributes = {
            column: property_row[column]
            for column in ["address", "unit", "mls_no", "loc_bin"]
        }
        coords = {
            axis: geocode_by_address[property_row["address"]][axis]
            for axis in ["lat", "lon"]
        }
        expected.append(
            update
            | {"source_file": file_by_alias.get(update["source_file"])}
            | attributes
            | coords
        )
    assert_same_rows(results["rebuild_store"], expected)
