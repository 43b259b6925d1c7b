"""Tests for batch job outputs, including failure recovery and idempotent reruns."""

import re
from datetime import date
from pathlib import Path

import pytest

from hearthline.jobs import extract, load, maintain
from hearthline.jobs.daily import run_daily
from hearthline.jobs.expectations import LoadValidationError
from hearthline.jobs.migrate import migrate
from hearthline.jobs.rebuild import rebuild_store
from hearthline.jobs.report import read_report
from hearthline.jobs.restore import restore
from hearthline.schemas import FAILURE_LOG_SCHEMA, SchemaError
from hearthline.sources.csv_files import write_csv
from hearthline.sources.snapshot import Snapshot
from tests.builders import BASE_URL, frame, line, page, table, write_snapshot
from tests.helpers import final_plan, collect_tuples, utc

ELM = "5 Elm Street, Halifax"
UNIT = "Unit 3 9 Oak Road, Dartmouth, B2Y 1A1"
POSTAL = {"postal_code": "B3H 1A1", "place_name": "Halifax"}


def write_scrape_files(workspace, files: dict[str, list[str]]) -> None:
    folder = Path(workspace.drop_folder.location.make_folder().path)
    for name, lines in files.items():
        (folder / name).write_text("".join(f"{text}\n" for text in lines))


def dropped(workspace) -> dict[str, list[str]]:
    folder = Path(workspace.drop_folder.location.path)
    parts_by_run = {
        run.name: sorted(run.glob("part-*")) or [run] for run in folder.glob("l*")
    }
    return {
        name: "".join(part.read_text() for part in parts).splitlines()
        for name, parts in parts_by_run.items()
    }


def make_fetch(fetched_at: str, url_id: int, html: str | None, run_no: int = 0) -> dict:
    return {
        "fetched_at": utc(fetched_at),
        "run_no": run_no,
        "url": f"{BASE_URL}/{url_id}",
        "html": html,
    }


def test_load_writes_rows_exactly_once_after_failure_at_each_step(
    spark, workspace, stopped_at
):
    existing_row = {"prop_id": 10, "address": ELM, "mls_no": 710012300}
    workspace.properties.replace(table(spark, "listing_properties", [existing_row]))
    hit = {
        "address_norm": f"{ELM}, NS, Canada",
        "coords": {"lat": 44.6},
        "osm_id": 1,
        "osm_displayname": "Canada",
    }
    workspace.gazetteer.replace(table(spark, "gazetteer", [hit]))
    write_scrape_files(
        workspace,
        {
            "listings_202009040.csv": [line(), "junk", line(UNIT, 710099900), line()],
            "listings_2020090410.csv": [
                line(UNIT, 710099900, "2020-09-04 18:00:00", "Price: $390,000")
            ],
            "listings_202009042.csv": [],
            "listings_202009030.csv": [line("1 Skipped Street", 1)],
            "listings_202009030.done": [],
            "listings.csv": [line("2 Skipped Street", 2)],
        },
    )
    for step in [
        "store/listing_properties",
        "store/listing_updates",
        "listings_2020090410.done",
    ]:
        with stopped_at(step):
            load.load_drop_folder(workspace)
    assert load.load_drop_folder(workspace).rows_added.isEmpty()

    store = workspace.store_state()
    assert collect_tuples(store.properties, "prop_id", "unit", "loc_bin") == [
        (10, None, None),
        (11, "3", "HRM, Other"),
    ]
    assert collect_tuples(store.updates, "prop_id", "price") == [
        (10, 400_000),
        (11, 390_000),
        (11, 400_000),
    ]
    assert collect_tuples(store.geocodes, "address", "lat") == [
        (ELM, 44.6),
        ("9 Oak Road, Dartmouth", None),
    ]
    assert [
        prop_id for _, prop_id in collect_tuples(store.properties, "row_no", "prop_id")
    ] == [10, 11]
    assert collect_tuples(workspace.loads.read()) == [
        ("listings_202009040.csv", "geocodes", 2),
        ("listings_202009040.csv", "listing_properties", 1),
        ("listings_202009040.csv", "listing_updates", 2),
        ("listings_2020090410.csv", "listing_updates", 1),
    ]
    assert collect_tuples(workspace.rejected_lines.read()) == [
        ("listings_202009040.csv", 2, "bad_time", "junk")
    ]
    assert {name for name in dropped(workspace) if name.endswith(".csv")} == {
        "listings.csv",
        "listings_202009030.csv",
    }

    backfill = load.load_drop_folder(workspace, reprocess=True)
    assert (
        collect_tuples(backfill.rows_added, "source_file", "rows_added")
        == [("listings_202009030.csv", 1)] * 3
    )
    versions = [store_table.version() for store_table in workspace.store_tables]
    assert load.load_drop_folder(workspace, reprocess=True).rows_added.isEmpty()
    assert [store_table.version() for store_table in workspace.store_tables] == versions


def test_failed_expectation_blocks_all_tables_and_reports_columns(workspace):
    # Synthetic lines simulating a layout change that removes the price label.
    lines = [
        line(mls=710010000 + n).replace("Price:", "Asking" if n else "Price:")
        for n in range(4)
    ]
    write_scrape_files(
        workspace,
        {
            "listings_202009040.csv": [
                f"{text}PID 7\tList Date 2020-09-01" for text in lines
            ]
        },
    )
    workspace.postals.replace(
        frame(workspace.spark, workspace.postals.schema, [POSTAL])
    )
    with pytest.raises(
        LoadValidationError, match=r"fill listing_updates\.price \(1 of 4\)$"
    ):
        load.load_drop_folder(workspace, min_filled_pct=26)
    assert [store_table.location.names() for store_table in workspace.store_tables] == [
        [],
        [],
        [],
    ]
    assert list(dropped(workspace)) == ["listings_202009040.csv"]

    checks = load.load_drop_folder(workspace, min_filled_pct=25).checks
    assert len(checks) == 20 and {check.n_rows for check in checks} == {4}
    assert [store_table.read().count() for store_table in workspace.store_tables] == [
        4,
        4,
        1,
    ]
    assert {
        check.n_rows
        for check in load.load_drop_folder(workspace, min_filled_pct=100).checks
    } == {0}


def test_daily_run_prunes_fetch_log_to_current_and_retry_partitions(spark, workspace):
    history = [
        make_fetch(f"2020-09-0{day} 05:00", day // 2, None if day == 4 else page())
        for day in range(1, 7)
    ]
    workspace.pages.append(table(spark, "listing_pages", history))
    extract.extract_new_pages(workspace, "earlier")
    # Corrupt the other date partitions so that reading any of them fails the run.
    pruned_files = list(
        Path(workspace.fetches.location.path).glob(
            "*/fetched_on=2020-09-0[1-4]/*.parquet"
        )
    )
    for file in pruned_files:
        file.write_text("no longer Parquet")

    refetch = make_fetch("2020-09-06 06:00", 3, page()) | {"fetch_id": 7}
    workspace.pages.append(table(spark, "listing_pages", [refetch]))
    extract.extract_new_pages(workspace, "today")
    assert collect_tuples(
        extract.reconcile_failures(workspace, "today", date(2020, 9, 6)), "outcome"
    ) == [("recovered",)]
    assert len(pruned_files) == 4 and collect_tuples(
        extract.read_run_fetches(workspace, "today"), "outcome"
    ) == [("skipped",)]
    plan = final_plan(workspace.fetches.read().where("fetched_on = '2020-09-05'"))
    assert re.search(r"PartitionFilters: \[[^]]*fetched_on", plan)
    assert list(
        Path(workspace.archived_failures.location.path).glob("*/failed_on=2020-09-04")
    )


def test_load_without_geocoding_defers_addresses_to_refresh(workspace):
    write_scrape_files(workspace, {"listings_202009040.csv": [line()]})
    rows_added = load.load_drop_folder(workspace, geocode=False).rows_added
    assert collect_tuples(rows_added, "table_name") == [
        ("listing_properties",),
        ("listing_updates",),
    ]
    assert not workspace.geocodes.location.exists()
    assert collect_tuples(
        maintain.refresh_geocodes(workspace), "address", "merge_action"
    ) == [(ELM, "inserted")]


def test_backfilled_columns_are_added_atomically_and_preserved_by_later_writes(
    spark, workspace, stopped_at
):
    existing_row = {"prop_id": 1, "address": ELM, "mls_no": 710012300, "roof": "Slate"}
    properties = workspace.properties
    properties.replace(
        table(
            spark,
            "listing_properties",
            [existing_row, existing_row | {"prop_id": None}, {"prop_id": 2}],
        )
    )
    fields = [
        "Zoning: R2",
        "Zoning: R2\tZoning: R1",
        "Roof: Zoning: R0",
        "Zoning: N/A\tType of Dock: Yes",
    ]
    write_scrape_files(
        workspace, {"listings_202009040.done": [line() + field for field in fields]}
    )
    labels = {"Zoning:": "zoning", "Type of Dock:": "dock"}

    with stopped_at("_COMMITTED"):
        maintain.backfill_labels(workspace, labels)
    assert "zoning" not in properties.read().columns
    expected = [
        (1, "Slate", "R1", "TRUE"),
        (2, "Slate", "R1", "TRUE"),
        (3, None, None, None),
    ]
    for _ in range(2):
        assert (
            collect_tuples(
                maintain.backfill_labels(workspace, labels),
                "row_no",
                "roof",
                "zoning",
                "dock",
            )
            == expected
        )

    properties.insert(
        table(spark, "listing_properties", [{"prop_id": 3}]).drop("row_no")
    )
    listings = table(spark, "listing_properties", [{"prop_id": 1}]).withColumnRenamed(
        "last_update", "datetime"
    )
    maintain.upsert_properties(workspace, listings)
    assert collect_tuples(properties.read(), "prop_id", "zoning") == [
        (1, "R1"),
        (2, None),
        (3, None),
    ]
    with pytest.raises(ValueError, match="roof"):
        maintain.backfill_labels(workspace, {"Top:": "Roof"})


def test_rebuild_resumes_after_failures_and_quarantines_orphaned_updates(
    spark, workspace, tmp_path, stopped_at
):
    legacy_row = {
        "datetime": utc("2020-05-01"),
        "address": ELM,
        "mls_no": 710012300,
        "price": 1.0,
        "lat": 44.0,
    }
    files = {
        "listings_202009040.done": line(),
        "listings_202009041.csv": line(UNIT, 710099900),
    }
    rows_by_table = {
        "legacy_listings": [
            legacy_row,
            legacy_row | {"address": None, "mls_no": 710055500},
        ],
        "scrape_lines": [
            {"source_file": name, "raw_line": text} for name, text in files.items()
        ],
    }
    tables = {
        name: table(spark, name, rows).toArrow() for name, rows in rows_by_table.items()
    }
    sources = Snapshot(spark, write_snapshot(tmp_path / "sources", tables))
    for step in ["migrated", "listings_202009041.done"]:
        with stopped_at(step):
            rebuild_store(workspace, sources)
    assert collect_tuples(
        rebuild_store(workspace, sources), "prop_id", "price", "source_file", "lat"
    ) == [
        (1, 1, None, 44),
        (1, 400_000, "listings_202009040.done", 44),
        (2, 400_000, "listings_202009041.csv", None),
    ]
    assert collect_tuples(workspace.orphaned_updates.read(), "prop_id") == [(2,)]


def test_rebuild_rejects_workspace_with_existing_store(spark, workspace):
    workspace.geocodes.replace(table(spark, "geocodes", [{}]))
    with pytest.raises(FileExistsError):
        rebuild_store(workspace, Snapshot(spark, "never read"))


def test_pages_are_extracted_exactly_once_across_appends_and_compaction(
    spark, workspace
):
    def append_and_extract(run_id: str, fetches: dict[int, dict]) -> None:
        workspace.pages.append(
            table(
                spark,
                "listing_pages",
                [row | {"fetch_id": n} for n, row in fetches.items()],
            )
        )
        if run_id == "after-compaction":
            assert ("listing_pages", 3) in collect_tuples(maintain.compact(workspace))
        extract.extract_new_pages(workspace, run_id)

    valid_fetch = make_fetch("2020-09-04 05:00", 1, page())
    failed_fetch = make_fetch("2020-09-04 05:00", 2, None)
    append_and_extract("first", {1: valid_fetch, 5: failed_fetch})
    append_and_extract("second", {3: valid_fetch, 4: failed_fetch, 5: failed_fetch})
    append_and_extract("after-compaction", {2: valid_fetch | {"run_no": 1}})
    outcomes = [
        outcome
        for _, outcome in collect_tuples(
            workspace.fetches.read(), "fetch_id", "outcome"
        )
    ]
    assert outcomes == ["scraped", "scraped", "skipped", "skipped", "failed"]
    assert collect_tuples(workspace.open_failures.read(), "fetch_id") == [(5,)]
    assert [len(lines) for lines in dropped(workspace).values()] == [1, 1]


def test_upsert_inserts_and_updates_without_overwriting_with_nulls(
    spark, workspace, stopped_at
):
    existing_row = {
        "prop_id": 1,
        "last_update": utc("2020-09-01"),
        "roof": "Slate",
        "heating": "Wood",
    }
    workspace.properties.replace(
        table(
            spark,
            "listing_properties",
            [existing_row, existing_row | {"prop_id": 2}, {"prop_id": None}],
        )
    )
    changes = {"last_update": utc("2020-09-02"), "roof": "Metal"}
    scraped_rows = [
        changes | {"prop_id": 1},
        changes | {"prop_id": 2, "last_update": utc("2020-09-01")},
        changes | {"prop_id": 3},
    ]
    listings = table(spark, "listing_properties", scraped_rows).withColumnRenamed(
        "last_update", "datetime"
    )

    with stopped_at("listing_properties"):
        maintain.upsert_properties(workspace, listings)
    assert collect_tuples(workspace.properties.read(), "roof") == [
        ("Slate",),
        ("Slate",),
        (None,),
    ]
    for actions in [("updated", "kept", "inserted"), ("kept", "kept", "kept")]:
        merged = collect_tuples(
            maintain.upsert_properties(workspace, listings),
            "prop_id",
            "roof",
            "heating",
            "merge_action",
        )
        assert merged == list(
            zip(
                (1, 2, 3),
                ("Metal", "Slate", "Metal"),
                ("Wood", "Wood", None),
                actions,
                strict=True,
            )
        )


def test_refresh_updates_only_geocodes_without_coordinates(spark, workspace):
    workspace.properties.replace(
        table(spark, "listing_properties", [{"address": name} for name in "abcd"])
    )
    existing_rows = [
        {"address": "a", "lat": 1.0, "lon": 1.0},
        {"address": "b"},
        {"address": "c", "lat": 3.0},
    ]
    workspace.geocodes.replace(table(spark, "geocodes", existing_rows))
    hit = {"coords": {"lat": 9.0, "lon": 9.0}, "osm_id": 1, "osm_displayname": "Canada"}
    workspace.gazetteer.replace(
        table(
            spark,
            "gazetteer",
            [hit | {"address_norm": f"{n}, NS, Canada"} for n in "ab"],
        )
    )
    for _ in range(2):
        maintain.refresh_geocodes(workspace)
        rows = collect_tuples(workspace.geocodes.read(), "row_no", "address", "lat")
        assert [row[1:] for row in rows] == [("a", 1), ("b", 9), ("c", 3), ("d", None)]


def test_repair_rewrites_only_tables_with_invalid_keys(spark, workspace):
    updates = [
        {"update_id": 5, "price": 1.0},
        {"update_id": 5, "price": 2.0},
        {"price": 3.0},
    ]
    workspace.updates.replace(table(spark, "listing_updates", updates))
    workspace.geocodes.replace(
        table(spark, "geocodes", [{"address": "a"}, {"address": "A"}])
    )
    assert ("listing_updates", 3, 1, 1, 1, True) in collect_tuples(
        maintain.repair_keys(workspace)
    )
    assert collect_tuples(workspace.updates.read(), "row_no", "price") == [(1, 1.0)]
    assert (
        collect_tuples(maintain.repair_keys(workspace), "rewritten") == [(False,)] * 3
    )
    assert [store_table.version() for store_table in workspace.store_tables] == [
        0,
        2,
        1,
    ]


def test_restore_rerun_preserves_later_changes(spark, workspace, data_root):
    snapshot = Snapshot(spark, str(data_root / "sf0.001"))
    restore(workspace, snapshot)
    workspace.geocodes.insert(
        table(spark, "geocodes", [{"address": ELM}]).drop("row_no")
    )
    workspace.drop_folder.mark_done(workspace.drop_folder.names_in("pending"))
    restore(workspace, snapshot)
    assert workspace.geocodes.read().count() == snapshot["geocodes"].count() + 1
    assert workspace.drop_folder.names_in("pending") == []


def test_audit_reports_missing_column(spark, workspace, folder):
    table(spark, "geocodes", [{}]).drop("osm_type").write.parquet((folder / "old").path)
    workspace.geocodes.start_from(folder / "old")
    with pytest.raises(SchemaError, match="geocodes lacks .* osm_type"):
        maintain.audit_store(workspace)


def test_migration_validates_row_count_before_overwriting_tables(
    spark, workspace, folder
):
    files = (folder / "listings").path, (folder / "postal").path
    legacy_row = {
        "datetime": utc("2020-05-01"),
        "address": ELM,
        "mls_no": 7,
        "description": 'Big, "airy"\nand bright',
    }
    write_csv(table(spark, "legacy_listings", [legacy_row, legacy_row]), files[0])
    write_csv(
        table(spark, "postal_codes", [{"postal_code": "B3H1A1", "fsa_province": 12}]),
        files[1],
    )
    write_scrape_files(workspace, {"listings_202005010.csv": []})

    with pytest.raises(ValueError, match="has 2 rows"):
        migrate(workspace, *files)
    assert not (workspace.root / "store").exists() and list(dropped(workspace)) == [
        "listings_202005010.csv"
    ]
    for _ in range(2):
        assert (
            collect_tuples(migrate(workspace, *files, minimum_rows=1), "rows_written")
            == [(1,)] * 4
        )
    assert collect_tuples(workspace.properties.read(), "description") == [
        (legacy_row["description"],)
    ]
    assert list(dropped(workspace)) == ["listings_202005010.done"]


def test_retries_deliver_recovered_listings_and_archive_each_failure_once(
    spark, workspace, stopped_at
):
    day, next_day = date(2020, 9, 3), date(2020, 9, 4)
    failure_log = [
        {"url": url, "failed_on": day}
        for url in [f"{BASE_URL}/1", f"{BASE_URL}/1 ", f"{BASE_URL}/2", "about:blank"]
    ]
    workspace.open_failures.append(frame(spark, FAILURE_LOG_SCHEMA, failure_log))
    fetches = [
        make_fetch("2020-09-04 05:00", 1, page()),
        make_fetch("2020-09-04 05:01", 2, ""),
        make_fetch("2020-09-04", 3, page()),
    ]
    pages = table(spark, "listing_pages", fetches)

    with stopped_at("open_failures"):
        extract.retry_failures(workspace, pages, "run")
    for _ in range(2):
        outcomes = collect_tuples(
            extract.retry_failures(workspace, pages, "run"), "outcome", "times_logged"
        )
        assert outcomes == [("failed_again", 1), ("recovered", 2), ("unroutable", 1)]
    assert collect_tuples(workspace.archived_failures.read(), "url") == sorted(
        (entry["url"],) for entry in failure_log
    )
    assert collect_tuples(workspace.open_failures.read(), "url", "failed_on") == [
        (f"{BASE_URL}/2", next_day)
    ]
    assert [
        record.split("\t")[2] for record in dropped(workspace)["listings_202009040.csv"]
    ] == [f"{BASE_URL}/1"]


def test_daily_run_resumes_after_failures_and_processes_only_new_pages(
    spark, workspace, stopped_at
):
    friday_fetches = [
        make_fetch("2020-09-04 05:00", 1, page()),
        make_fetch("2020-09-04 05:01", 2, None),
        make_fetch("2020-09-04", 3, ""),
    ]
    saturday_fetches = [
        make_fetch("2020-09-05 05:00", 2, page(UNIT, 710099900)) | {"fetch_id": 4}
    ]

    def run_job(as_of: str) -> list[int]:
        return [row.n for row in run_daily(spark, workspace.root, utc(as_of)).collect()]

    workspace.pages.append(table(spark, "listing_pages", friday_fetches))
    assert run_job("2020-09-04 06:00") == [1, 2, 0, 1, 1, 1]

    workspace.pages.append(table(spark, "listing_pages", saturday_fetches))
    for step in [
        "drop/listings",
        "logs/fetches",
        "logs/archived_failures",
        "store/geocodes",
        "/report/",
    ]:
        with stopped_at(step):
            run_job("2020-09-05 06:00")
    assert collect_tuples(read_report(workspace, "daily_net_flow"), "obs_date") == [
        (date(2020, 9, 4),)
    ]
    assert run_job("2020-09-05 06:00") == [1, 0, 1, 2, 2, 2]

    assert sorted(dropped(workspace)) == [
        "listings_202009040.done",
        "listings_202009050.done",
    ]
    assert collect_tuples(workspace.archived_failures.read(), "url") == [
        (f"{BASE_URL}/2",)
    ]
    assert collect_tuples(workspace.open_failures.read(), "url") == [(f"{BASE_URL}/3",)]
    header = collect_tuples(read_report(workspace, "header"))
    assert header == [
        (2, 2, 2, "very early in the morning on Saturday September 5, 2020")
    ]
