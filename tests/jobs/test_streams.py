"""Streaming job tests covering mid-batch failures, late data and duplicate rows."""

import os
from dataclasses import replace
from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import array_contains, lit, raise_error, when

from hearthline.functions.fields import text_values
from hearthline.plans.formula_models import train
from hearthline.schemas import LONG, SCRAPE_LINES_SCHEMA, struct
from hearthline.sources.location import Location
from hearthline.sources.snapshot import TABLE_SCHEMAS
from hearthline.sources.tables import Table
from hearthline.streaming import alerts, closing, failures, readings, scoring
from hearthline.streaming.ingest import drain_drop_folder, scrape_ingest
from hearthline.streaming.job import ChangeLog, StreamChannel, StreamJob
from tests.builders import frame, line, page, table
from tests.helpers import collect_tuples, utc
from tests.jobs.test_batch_jobs import UNIT, write_scrape_files, make_fetch


class Inbox:
    """A Parquet streaming source that tests can append table rows to."""

    def __init__(self, folder, name: str):
        self.spark = folder.spark
        self.name = name
        self.path = (folder / "inbox").make_folder().path
        self.stream = self.spark.readStream.schema(TABLE_SCHEMAS[name]).parquet(
            self.path
        )

    def add(self, *rows: dict) -> None:
        table(self.spark, self.name, list(rows)).write.mode("append").parquet(self.path)


def make_reading(
    row_no: int, day: int, price: float, update_id: int | None = None
) -> dict:
    listing_fields = {"prop_id": 1, "status": "For Sale", "price": price}
    return {
        "row_no": row_no,
        "update_id": update_id,
        "datetime": utc(f"2020-06-{day:02}"),
        **listing_fields,
    }


def stop_before_checkpoint_commit(job: StreamJob) -> None:
    """Fail the job after a batch is written but before its checkpoint commit, forcing a replay on restart."""

    def write_then_fail(batch_df, tag):
        job.handle_batch(batch_df, tag)
        raise RuntimeError("stopped by the test")

    with pytest.raises(Exception, match="stopped by the test"):
        replace(job, handle_batch=write_then_fail).catch_up()


def read_state_store(folder, operator: int = 0):
    """Read one stateful operator's state from the job checkpoint under ``folder``."""
    return (
        folder.spark.read.format("statestore")
        .option("operatorId", operator)
        .load((folder / "checkpoint").path)
    )


@pytest.fixture
def inbox(folder):
    return Inbox(folder, "listing_updates")


def test_replayed_batch_is_counted_once(inbox, folder):
    job = readings.status_counts(inbox.stream, folder / "job")
    inbox.add(make_reading(1, 2, 1.0), make_reading(2, 8, 1.0))
    stop_before_checkpoint_commit(job)
    inbox.add(make_reading(3, 1, 1.0))
    job.catch_up()
    weekly_counts = collect_tuples(
        job.result().where("period_kind = 'week'"), "period_start", "n"
    )
    assert [(start.day, n) for start, n in weekly_counts] == [(1, 2), (8, 1)]


def test_duplicate_update_id_is_dropped_regardless_of_lateness(inbox, folder):
    job = readings.unique_readings(inbox.stream, folder / "job")
    inbox.add(
        make_reading(2, 9, 2.0, 70),
        make_reading(1, 9, 1.0, 70),
        make_reading(3, 9, 3.0),
    )
    stop_before_checkpoint_commit(job)
    inbox.add(make_reading(4, 1, 4.0, 70), make_reading(5, 1, 5.0, 60))
    job.catch_up()
    assert collect_tuples(job.result(), "update_id", "price") == [(60, 5.0), (70, 1.0)]


def test_late_reading_updates_event_but_not_current_state(spark, inbox, folder):
    properties_df = table(
        spark,
        "listing_properties",
        [{"prop_id": 1, "loc_bin": "Dartmouth", "prop_type": "Land"}],
    )
    events_job = readings.market_events(inbox.stream, folder / "events", properties_df)
    listings_job = readings.current_listings(inbox.stream, folder / "current")
    for reading in [make_reading(1, 20, 5.0), make_reading(2, 3, 5.0)]:
        inbox.add(reading)
        events_job.catch_up()
        listings_job.catch_up()
    assert collect_tuples(events_job.result(), "row_no", "n_readings", "last_seen") == [
        (2, 2, utc("2020-06-20"))
    ]
    assert collect_tuples(listings_job.result(), "row_no", "first_seen") == [
        (1, utc("2020-06-03"))
    ]


def test_alerts_recover_from_crashes_before_and_after_write(inbox, folder, stopped_at):
    job = alerts.price_alerts(inbox.stream, folder / "job")
    inbox.add(
        make_reading(1, 1, 100.0), make_reading(2, 5, 90.0), make_reading(3, 5, 80.0)
    )
    with stopped_at("job/alerts"):
        job.catch_up()
    stop_before_checkpoint_commit(job)
    inbox.add(
        make_reading(4, 2, 70.0),
        make_reading(5, 5, 60.0),
        make_reading(6, 6, 99.0),
        make_reading(7, 7, 900.0),
        make_reading(8, 8, 990.0),
    )
    job.catch_up()
    assert collect_tuples(job.result(), "row_no", "previous_price") == [
        (2, 100.0),
        (6, 90.0),
        (8, 900.0),
    ]
    assert collect_tuples(read_state_store(job.folder), "value.groupState.price") == [
        ([990.0],)
    ]


def test_hot_key_is_reduced_to_one_row_per_task_before_state_update(
    spark, inbox, folder, monkeypatch
):
    original_swap = alerts._swap_last_prices

    def checked_swap(key, pdf_iter, state):
        pdfs = list(pdf_iter)
        assert sum((pdf.prop_id == 1).sum() for pdf in pdfs) <= 8
        return original_swap(key, iter(pdfs), state)

    monkeypatch.setattr(alerts, "_swap_last_prices", checked_swap)
    columns = [
        "IF(id % 3 = 0, 1, id + 1) AS prop_id",
        "timestamp_seconds(id) AS datetime",
        "100D + id % 2 AS price",
    ]
    spark.range(30_000, numPartitions=8).selectExpr(
        "id AS row_no", *columns
    ).write.mode("append").parquet(inbox.path)
    job = alerts.price_alerts(inbox.stream, folder / "job")
    job.catch_up()
    assert job.result().count() == 9999
    assert (
        read_state_store(job.folder)
        .selectExpr("max(size(value.groupState.price))")
        .first()[0]
        == 171
    )


def test_daily_windows_close_once_across_restarts_and_evict_dedup_state(
    spark, inbox, folder, stopped_at
):
    def get_ids_in_state() -> list[int]:
        state_df = read_state_store(folder / "job" / "closer", operator=1).where(
            "NOT key.is_tally"
        )
        return [update_id for (update_id,) in collect_tuples(state_df, "key.id")]

    def get_daily_metrics() -> list[tuple]:
        return [
            (day.day, *metrics) for day, _, *metrics in collect_tuples(job.result())
        ]

    job = closing.close_days(inbox.stream, folder / "job")
    inbox.add(
        make_reading(1, 1, 10.0, 70),
        make_reading(2, 1, 99.0, 70),
        make_reading(3, 2, 20.0, 71),
        make_reading(4, 8, 1.0, 72),
    )
    with stopped_at("job/newest"):
        job.catch_up()
    # Include a duplicate from an earlier batch, a reading exactly seven days old, and one that is late within its batch.
    inbox.add(
        make_reading(5, 2, 99.0, 71),
        make_reading(6, 1, 9.0, 73),
        make_reading(7, 10, 1.0, 74),
        make_reading(8, 3, 9.0, 75),
    )
    with stopped_at("job/closed"):
        job.catch_up()
    job.catch_up()
    assert get_daily_metrics() == [
        (1, 1, 1, 1, 10.0),
        (2, 1, 1, 0, 20.0),
    ] and get_ids_in_state() == [70, 71, 72, 74]

    inbox.add(make_reading(9, 30, 1.0, 76), make_reading(10, 2, 9.0, 71))
    job.catch_up()
    assert get_daily_metrics()[1:] == [
        (2, 1, 1, 1, 20.0),
        (3, 0, 0, 1, None),
        (8, 1, 0, 0, 1.0),
        (10, 1, 0, 0, 1.0),
    ]
    assert get_ids_in_state() == [76]
    closed_table = Table(folder / "job" / "closed", closing.CLOSED_DAYS_SCHEMA)
    assert [closed_table.read([commit]).count() for commit in closed_table.live()] == [
        2,
        2,
    ]


def test_readings_are_scored_once_with_latest_saved_model(spark, inbox, folder):
    for price_per_sqft in (100.0, 200.0):
        sales = [
            ("Dartmouth", sqft, 0, price_per_sqft * sqft) for sqft in (1000.0, 2000.0)
        ]
        model = train(
            "simple",
            frame(
                spark, "area string, sqft_tla double, storey int, price double", sales
            ),
        )
        scoring.save_model(model, folder / "models")
    condo = {
        "prop_id": 1,
        "loc_bin": "Dartmouth",
        "prop_type": "Condominium",
        "sqft_tla": 1500.0,
    }
    properties_df = table(
        spark,
        "listing_properties",
        [condo, condo | {"prop_id": 2, "loc_bin": "HRM, Other"}],
    )

    job = scoring.price_scoring(
        inbox.stream, folder / "job", properties_df, folder / "models"
    )
    inbox.add(make_reading(1, 9, 280_000.0))
    stop_before_checkpoint_commit(job)
    inbox.add(
        make_reading(2, 1, 280_000.0) | {"prop_id": 2}, make_reading(3, 9, 900_000.0)
    )
    job.catch_up()
    assert collect_tuples(job.result(), "row_no", "pred_price") == [
        (1, pytest.approx(300_000)),
        (2, None),
    ]


def test_late_success_clears_only_earlier_failures(folder, stopped_at):
    inbox = Inbox(folder, "listing_pages")
    job = failures.open_failures(inbox.stream, folder / "job")
    inbox.add(
        make_fetch("2020-09-01", 1, ""),
        make_fetch("2020-09-03", 1, None),
        make_fetch("2020-09-01", 2, ""),
    )
    job.catch_up()
    assert collect_tuples(job.result(), "n_open") == [(1,), (2,)]

    inbox.add(make_fetch("2020-09-02", 1, page()), make_fetch("2020-09-01", 2, page()))
    with stopped_at("quarantine"):
        job.catch_up()
    job.catch_up()
    assert collect_tuples(job.result(), "n_open", "first_failed", "last_success") == [
        (1, utc("2020-09-03"), utc("2020-09-02"))
    ]


def test_quarantine_is_rewritten_only_when_quarantined_url_recovers(folder):
    inbox = Inbox(folder, "listing_pages")
    job = failures.open_failures(inbox.stream, folder / "job")
    failed_fetches = [make_fetch("2020-09-01", url_id, "") for url_id in range(6)]
    for batch in [
        failed_fetches[:5],
        [make_fetch("2020-09-02", 5, page()), failed_fetches[1]],
        [make_fetch("2020-09-02", 0, page()), failed_fetches[5]],
    ]:
        inbox.add(*batch)
        query = job.start(availableNow=True)
        query.awaitTermination()
    quarantine = Table(
        folder / "job" / "keeper" / "quarantine", failures.QUARANTINE_SCHEMA
    )
    writes = [
        (commit.kind, quarantine.read([commit]).count())
        for commit in quarantine.tagged("batch-*")
    ]
    assert writes[::-1] == [("append", 5), ("append", 1), ("full", 4)]
    assert collect_tuples(job.result(), "n_open") == [(1,), (1,), (1,), (2,)]
    assert (
        read_state_store(folder / "job" / "keeper").count(),
        query.lastProgress.numInputRows,
    ) == (6, 2)


@pytest.mark.usefixtures("many_partitions")
def test_failures_for_skewed_url_are_distributed_across_tasks(spark, folder):
    inbox = Inbox(folder, "listing_pages")
    fetches_df = spark.range(30_000).selectExpr(
        "timestamp_seconds(id) fetched_at", "string(IF(id % 3 = 0, 0, id)) url"
    )
    fetches_df.write.mode("append").parquet(inbox.path)
    job = failures.open_failures(inbox.stream, folder / "job")
    job.catch_up()
    failures_df = (
        Table(folder / "job" / "keeper" / "failures", failures.FAILURE_TIMES_SCHEMA)
        .read()
        .where("url = '0'")
    )
    assert (
        max(n for _, n in failures_df.groupBy("_metadata.file_name").count().collect())
        < 3000
    )
    quarantine_df = Table(
        folder / "job" / "keeper" / "quarantine", failures.QUARANTINE_SCHEMA
    ).read()
    assert collect_tuples(quarantine_df.where("url = '0'"), "n_open") == [(10_000,)]
    assert collect_tuples(job.result().where("url = '0'"), "n_open") == [(10_000,)]


def test_recovery_prunes_failure_partitions_older_than_late_success(folder):
    inbox = Inbox(folder, "listing_pages")
    job = failures.open_failures(inbox.stream, folder / "job")
    inbox.add(
        *(
            make_fetch(f"2020-09-0{day}", url_id, "")
            for day in (1, 2, 4, 5)
            for url_id in range(3)
        )
    )
    job.catch_up()
    # Corrupt the earliest date partitions so the batch fails unless they are pruned.
    old_files = list(
        Path(folder.path).glob(
            "job/keeper/failures/*/failed_on=2020-09-0[12]/*.parquet"
        )
    )
    for file in old_files:
        file.write_text("no longer Parquet")

    inbox.add(
        make_fetch("2020-09-06", 0, page()),
        make_fetch("2020-09-04", 1, page()),
        make_fetch("2020-09-07", 1, ""),
    )
    job.catch_up()
    assert old_files and collect_tuples(job.result(), "n_open", "first_failed") == [
        (2, utc("2020-09-05")),
        (4, utc("2020-09-01")),
    ]


def test_open_failures_match_reference_for_out_of_order_fetches(folder, stopped_at):
    def compute_expected_failures(fetches: list[dict]) -> list[tuple]:
        rows = []
        for url in sorted({fetch["url"] for fetch in fetches}):
            url_fetches = [fetch for fetch in fetches if fetch["url"] == url]
            last_success = max(
                (fetch["fetched_at"] for fetch in url_fetches if fetch["html"]),
                default=None,
            )
            if failure_times := [
                fetch["fetched_at"]
                for fetch in url_fetches
                if not last_success or fetch["fetched_at"] > last_success
            ]:
                rows.append(
                    (
                        url,
                        len(failure_times),
                        min(failure_times),
                        max(failure_times),
                        last_success,
                    )
                )
        return rows

    rng = Random(4)
    inbox = Inbox(folder, "listing_pages")
    all_fetches = []
    job = failures.open_failures(inbox.stream, folder / "job")
    for crash_point in [None, "keeper/failures", "keeper/quarantine"]:
        pages = rng.choices(["", page()], [5, 1], k=150)
        batch = [
            make_fetch(f"2020-09-0{rng.randint(1, 9)}", rng.randrange(40), html)
            for html in pages
        ]
        inbox.add(*batch)
        all_fetches += batch
        if crash_point:
            with stopped_at(crash_point):
                job.catch_up()
        job.catch_up()
        assert collect_tuples(job.result()) == compute_expected_failures(all_fetches)


def test_backlog_is_ingested_in_whole_runs_and_archived_only_after_commit(
    spark, workspace, stopped_at, monkeypatch
):
    # Keep the crawl as a directory of part files, which a per-batch file limit could split across batches.
    monkeypatch.setattr(Location, "can_concat", lambda _: False)
    drop_folder = workspace.drop_folder
    filenames = [f"listings_20200904{run}.csv" for run in (0, 1, 10, 2)]
    crawl_rows = [
        (n, filenames[1], line(time=f"2020-09-04 13:00:{n:02}")) for n in range(40)
    ]
    drop_folder.deliver(frame(spark, SCRAPE_LINES_SCHEMA, crawl_rows))
    write_scrape_files(
        workspace,
        {
            filenames[0]: [line(), ""],
            filenames[2]: [],
            filenames[3]: [line(), line(UNIT, 710099900)],
        },
    )
    write_scrape_files(
        workspace, {"listings_202009030.done": [line()], "left + alone.txt": ["a", "b"]}
    )
    # Backdate the last run's modification time by years. It must not be processed first or skipped as a result.
    os.utime((drop_folder.location / filenames[3]).path, (1e9, 1e9))
    assert len((drop_folder.location / filenames[1]).names()) > 2

    for crash_point in ["store/listing_updates", "drop-archive/"]:
        with stopped_at(crash_point):
            drain_drop_folder(workspace, max_files=2)
        assert drop_folder.archive.names() == []
    expected = [
        ("left + alone.txt", None, 2, 0),
        ("listings_202009030.done", None, 1, 0),
    ]
    expected += zip(filenames, [1, 1, 2, 2], [2, 40, 0, 2], [1, 40, 0, 1], strict=True)
    for _ in range(2):
        assert collect_tuples(drain_drop_folder(workspace, max_files=2)) == expected
    assert (
        workspace.updates.read().count() == 42 and drop_folder.read_all().count() == 45
    )
    assert drop_folder.deliver(
        frame(spark, SCRAPE_LINES_SCHEMA, [(1, filenames[0], "more")])
    ) == ["listings_202009043.csv"]


def test_drain_parses_attributes_only_for_new_properties(spark, workspace, monkeypatch):
    def checked_text_values(texts, labels):
        is_unnecessary_read = array_contains(texts, "Roof: Unread") & lit(
            "Roof:" in labels
        )
        return when(
            is_unnecessary_read, raise_error("an attribute was read in vain")
        ).otherwise(text_values(texts, labels))

    monkeypatch.setattr("hearthline.functions.fields.text_values", checked_text_values)
    existing_property = {
        "prop_id": 1,
        "address": "5 Elm Street, Halifax",
        "mls_no": 710012300,
    }
    workspace.properties.replace(
        table(spark, "listing_properties", [existing_property])
    )
    existing_line = line(
        existing_property["address"], 710012300, "2020-09-04 12:00:00", "Roof: Unread"
    )
    new_line = line(
        UNIT, 710099900, "2020-09-04 12:00:00", "Roof: Slate", "Bedrooms: 3"
    )
    rescraped_line = line(UNIT, 710099900, "2020-09-04 13:00:00", "Roof: Unread")
    write_scrape_files(
        workspace,
        {
            "listings_202009040.csv": [existing_line, new_line],
            "listings_202009041.csv": [rescraped_line],
        },
    )
    drain_drop_folder(workspace)
    assert collect_tuples(
        workspace.properties.read(), "prop_id", "roof", "bedrooms"
    ) == [(1, None, None), (2, "Slate", 3)]
    expected = [(prop_id, "For Sale", 400_000) for prop_id in (1, 2, 2)]
    assert (
        collect_tuples(workspace.updates.read(), "prop_id", "status", "price")
        == expected
    )


def test_streaming_ingest_loads_each_file_once(workspace, stopped_at):
    job = scrape_ingest(workspace)
    superseded_files = {
        "listings_202009030.csv": [line("1 Skipped Street", 1)],
        "listings_202009030.done": [line()],
    }
    write_scrape_files(
        workspace, {"listings_202009040.csv": [line(UNIT), "junk"], **superseded_files}
    )
    with stopped_at("store/listing_updates"):
        job.catch_up()
    job.catch_up()
    version = workspace.updates.version()
    job.catch_up()
    assert workspace.updates.version() == version
    assert collect_tuples(job.result(), "prop_id", "unit") == [(1, "3")]
    assert collect_tuples(workspace.rejected_lines.read(), "line_id", "verdict") == [
        (2, "bad_time")
    ]

    workspace.updates.insert(
        table(workspace.spark, "listing_updates", [make_reading(0, 1, 1.0, 7)]).drop(
            "row_no"
        )
    )
    assert workspace.updates.compact() == 2
    assert collect_tuples(job.result(), "prop_id", "unit") == [(1, "3")]


def test_change_log_is_compacted_periodically(spark, folder, monkeypatch):
    monkeypatch.setattr("hearthline.streaming.job.MAX_CHANGE_WRITES", 3)
    schema = struct(k=LONG, v=LONG)
    change_log = ChangeLog(folder / "current", schema, ["k"])
    for batch_id in range(5):
        change_log.append(
            frame(spark, schema, [(None, batch_id), (batch_id // 2, batch_id)]),
            f"batch-{batch_id}",
        )
    assert collect_tuples(change_log.current()) == [(0, 1), (1, 3), (2, 4), (None, 4)]
    assert len(change_log.table.live()) == 2


def test_channel_batches_are_processed_once_and_archived_across_restarts(
    spark, folder, stopped_at
):
    schema = struct(k=LONG)
    channel = StreamChannel(folder / "handover", schema)
    output = Table(folder / "output", schema)
    consumer_job = StreamJob(
        channel.stream, folder / "reader", output.append, output.read
    )

    def send_batch(batch_id: int) -> None:
        channel.put(frame(spark, schema, [(batch_id,)]), f"batch-{batch_id}")
        channel.pass_to(consumer_job)

    for batch_id, crash_point in enumerate(["output/", "handover-archive/"]):
        with stopped_at(crash_point):
            send_batch(batch_id)
        assert channel.folder.names() == [f"batch-{batch_id}"]
        for _ in range(2):
            send_batch(batch_id)
            assert channel.folder.names() == []
    assert collect_tuples(consumer_job.result()) == [
        (0,),
        (1,),
    ] and channel.archive.names() == ["batch-0", "batch-1"]
