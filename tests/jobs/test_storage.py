"""Tests for table storage, the drop folder, CSV I/O and scratch space."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from hearthline.jobs.restore import restore
from hearthline.schemas import (
    DOUBLE,
    LONG,
    POSTAL_CODES_SCHEMA,
    SCRAPE_LINES_SCHEMA,
    STRING,
    TIMESTAMP,
    SchemaError,
    struct,
)
from hearthline.sources import scratch
from hearthline.sources.csv_files import read_csv, write_csv
from hearthline.sources.drop_folder import (
    CONTENT_PARTITION_DIR,
    DropFolder,
    with_line_numbers,
)
from hearthline.sources.location import Location
from hearthline.sources.snapshot import Snapshot
from hearthline.sources.tables import Table
from tests.builders import frame, write_snapshot
from tests.helpers import final_plan, collect_tuples, utc
from tests.jobs.test_batch_jobs import dropped

RUN_FILE_NAME = "listings_202009040.csv"


def test_table_reads_only_committed_writes(spark, folder, stopped_at):
    table = Table(folder / "numbers", struct(id=LONG))
    assert table.read().isEmpty()
    table.append(spark.range(2))
    snapshot_df = table.read()
    with stopped_at("numbers"):
        table.replace(spark.range(50, 60))
    table.append(spark.range(2, 3))
    assert collect_tuples(table.read()) == [(0,), (1,), (2,)]
    table.replace(table.read().where("id > 1"))
    assert collect_tuples(table.read()) == [(2,)]
    assert collect_tuples(snapshot_df) == [(0,), (1,)]


def test_tagged_write_is_idempotent(spark, folder):
    table = Table(folder / "numbers", struct(id=LONG))
    table.append(spark.range(1), "first")
    assert (
        collect_tuples(table.append(spark.range(5, 9), "first"))
        == collect_tuples(table.read())
        == [(0,)]
    )


def test_empty_append_leaves_no_files(spark, folder):
    table = Table(folder / "numbers", struct(id=LONG))
    table.append(spark.range(2))
    assert table.append(spark.range(5).where("hash(id) = 0"), "nothing").isEmpty()
    assert table.location.names() == ["00000001.append"]


def test_inserts_are_sorted_by_id_and_numbered_without_table_scan(spark, workspace):
    updates = workspace.updates
    inserted_df = updates.insert(
        frame(spark, updates.declared, [{"update_id": n} for n in (3, 1, 2)]).coalesce(
            1
        )
    )
    assert [row.update_id for row in inserted_df.collect()] == [1, 2, 3]
    next_row_no = spark.range(1).coalesce(1).select(updates.fresh_row_no())
    assert "Scan" not in final_plan(next_row_no) and next_row_no.first()[0] == 4


def test_writes_enforce_declared_schema(spark, workspace):
    updates = frame(spark, workspace.updates.declared, [])
    with pytest.raises(SchemaError, match="listing_updates lacks .* price"):
        workspace.updates.insert(updates.drop("price"))
    with pytest.raises(SchemaError, match="does not declare .* extra"):
        workspace.updates.insert(updates.selectExpr("*", "1 AS extra"))

    properties = frame(spark, workspace.properties.declared, [{"prop_id": 1}])
    with pytest.raises(SchemaError, match="loc_bin"):
        workspace.properties.insert(properties.drop("loc_bin"))
    assert collect_tuples(
        workspace.properties.insert(properties.drop("roof")), "prop_id", "roof"
    ) == [(1, None)]


def test_delivery_is_idempotent_and_never_overwrites(spark, workspace, stopped_at):
    drop_folder = workspace.drop_folder
    first_df, second_df = (
        frame(
            spark,
            SCRAPE_LINES_SCHEMA,
            [(2, RUN_FILE_NAME, "b"), (1, RUN_FILE_NAME, text)],
        )
        for text in ["a", "other"]
    )
    for step in [CONTENT_PARTITION_DIR, f"drop/{RUN_FILE_NAME}"]:
        with stopped_at(step):
            drop_folder.deliver(first_df)
        assert drop_folder.location.names() == []
    assert drop_folder.deliver(first_df) == [RUN_FILE_NAME]
    drop_folder.mark_done([RUN_FILE_NAME])
    assert drop_folder.deliver(first_df) == []
    assert drop_folder.deliver(second_df) == ["listings_202009041.csv"]
    assert dropped(workspace) == {
        "listings_202009040.done": ["a", "b"],
        "listings_202009041.csv": ["other", "b"],
    }


def test_restore_accepts_long_file_name_and_raises_above_file_system_limit(
    spark, workspace, tmp_path
):
    def restore_run(name: str) -> None:
        tables = {
            "scrape_lines": frame(
                spark, SCRAPE_LINES_SCHEMA, [(1, name, "a line")]
            ).toArrow()
        }
        restore(
            workspace,
            Snapshot(spark, write_snapshot(tmp_path / str(len(name)), tables)),
            ["scrape_lines"],
        )

    restore_run(long_name := f"listings_{'2' * 235}.csv")
    assert collect_tuples(
        workspace.drop_folder.read([long_name]), "source_file", "raw_line"
    ) == [(long_name, "a line")]
    with pytest.raises(Exception, match="could not move|too long"):
        restore_run(f"listings_{'2' * 300}.csv")


@pytest.mark.parametrize("can_concat", [True, False])
def test_parallel_write_and_read_preserve_line_order(
    spark, folder, configure, monkeypatch, can_concat
):
    def concat_spy(target: Location, parts: list[Location]) -> Location:
        part_counts.append(len(parts))
        return original_concat(target, parts)

    part_counts, original_concat = [], Location.concat
    monkeypatch.setattr(Location, "concat", concat_spy)
    # A mounted file system on a cluster does not support file concatenation.
    monkeypatch.setattr("hearthline.sources.location.is_local", lambda _: can_concat)
    drop_folder = DropFolder(folder / "drop", folder / "outbox", part_bytes=2000)
    lines = [(n, RUN_FILE_NAME, f"line {n}" * (n % 7)) for n in range(1, 1001)] + [
        (1, "listings_2020090410.csv", "alone")
    ]
    names = drop_folder.deliver(frame(spark, SCRAPE_LINES_SCHEMA, lines).repartition(4))
    if can_concat:
        files = {
            file.name: file.read_text()
            for file in Path(drop_folder.location.path).iterdir()
        }
        assert files == {
            name: "".join(f"{text}\n" for _, run, text in lines if run == name)
            for name in names
        }
        assert min(part_counts) == 1 and max(part_counts) > 8
    else:
        large_run_parts, small_run_parts = (
            (drop_folder.location / name).names() for name in names
        )
        assert len(large_run_parts) > 1 and all(
            part.startswith("part-") for part in large_run_parts + small_run_parts
        )
    assert not any(path.is_file() for path in Path(drop_folder.outbox.path).rglob("*"))

    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    assert collect_tuples(
        with_line_numbers(scratch.materialize(drop_folder.read(names)))
    ) == sorted(lines)


def test_lines_split_only_on_lf_or_crlf(workspace):
    (workspace.drop_folder.location / RUN_FILE_NAME).write_text(
        "one\r\ntwo\rstill two\nthree"
    )
    assert collect_tuples(workspace.drop_folder.read([RUN_FILE_NAME]), "raw_line") == [
        ("one",),
        ("three",),
        ("two\rstill two",),
    ]


def test_csv_round_trip_preserves_values(spark, folder):
    # Synthetic strings covering edge cases that CSV dialects handle differently.
    texts = ["", None, " padded ", 'say "hi", ok', "two\nlines", "dos\r\nline", "cr\r"]
    texts += ["back\\slash\\", "NA", "#x", "🏡"]
    schema = struct(text=STRING, number=DOUBLE, time=TIMESTAMP)
    df = frame(
        spark,
        schema,
        [(text, 0.1 + 0.2, utc("2020-03-08 02:30:00.000001")) for text in texts],
    )
    write_csv(df.repartition(2), (folder / "csv").path)
    assert collect_tuples(
        read_csv(spark, (folder / "csv").path, schema)
    ) == collect_tuples(df)


def test_csv_columns_are_resolved_by_snake_case_header(spark, tmp_path):
    file = tmp_path / "postal.csv"
    file.write_text(
        "Place Name,PostalCode,FSA-Province,AreaType,LATITUDE,Longitude\nNA,B3H1A1,12,Urban,44.6,-63.5\n"
    )
    assert collect_tuples(
        read_csv(spark, str(file), POSTAL_CODES_SCHEMA, null_marker="NA")
    ) == [("B3H1A1", None, 12, 44.6, -63.5)]
    with pytest.raises(SchemaError, match="altitude"):
        read_csv(spark, str(file), struct(altitude=DOUBLE))


def test_csv_is_read_in_parallel_when_multi_line_is_disabled(
    spark, tmp_path, configure
):
    file = tmp_path / "large.csv"
    file.write_text(
        "Row No,Text\n" + "".join(f'{n},"say ""hi"", {n}"\n' for n in range(5000))
    )
    configure({"spark.sql.files.maxPartitionBytes": "10000"})
    unsplit_df, split_df = (
        read_csv(spark, str(file), struct(row_no=LONG, text=STRING), multi_line=enabled)
        for enabled in (True, False)
    )
    assert (
        collect_tuples(split_df) == collect_tuples(unsplit_df)
        and split_df.selectExpr("spark_partition_id()").distinct().count() > 10
    )


def test_append_writes_and_counts_rows_in_single_spark_job(spark, folder):
    spark.sparkContext.setJobGroup(folder.name, "an append")
    try:
        Table(folder / "numbers", struct(id=LONG)).append(spark.range(9))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(folder.name)) == 1


def test_scratch_uses_checkpoint_dir_and_scope_deletes_only_its_own_files(spark):
    unscoped_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        scoped_files = scratch.materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in file
        for file in unscoped_df.inputFiles()
    )
    assert not any(Path(file.removeprefix("file://")).exists() for file in scoped_files)
    assert unscoped_df.count() == 3


def test_scratch_location_raises_without_checkpoint_dir(monkeypatch):
    def make_stub_session(master: str) -> SimpleNamespace:
        return SimpleNamespace(
            conf={},
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    for master, local_folders in [
        ("local[2]", []),
        ("yarn", ["/only/on/this/machine"]),
    ]:
        monkeypatch.setattr(scratch, "_local_folders", local_folders)
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            scratch.scratch_location(make_stub_session(master), "rows")
