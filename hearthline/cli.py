"""Command-line interface with one subcommand per job, each run against a workspace folder."""

import argparse
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from hearthline.jobs import (
    daily,
    load,
    maintain,
    migrate,
    models,
    publish,
    rebuild,
    report,
    restore,
)
from hearthline.plans.formula_models import build_model_features
from hearthline.plans.listing_tables import WATCHED_STREET
from hearthline.session import build_session
from hearthline.sources.csv_files import UNUSED_NULL_MARKER
from hearthline.sources.scratch import set_local_scratch_folder
from hearthline.sources.snapshot import Snapshot
from hearthline.sources.workspace import Workspace
from hearthline.streaming.ingest import drain_drop_folder, scrape_ingest
from hearthline.streaming.job import StreamJob
from hearthline.streaming.named import STREAMS, build_named_stream

MAX_DISPLAY_ROWS = 200


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    set_local_scratch_folder(f"{options.workspace}/scratch")
    summary = options.run(
        Workspace(build_session(options.master), options.workspace), options
    )
    if isinstance(summary, DataFrame):
        summary.show(MAX_DISPLAY_ROWS, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hearthline", description="Run a listing job on a workspace folder."
    )
    parser.add_argument(
        "--master",
        help="the Spark master; by default Spark's own configuration decides",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, description: str, handler: Callable
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.add_argument("workspace", help="the working folder")
        subparser.set_defaults(run=handler)
        return subparser

    as_of_kwargs = {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "a UTC time such as 2020-09-07T14:00",
    }

    restore_cmd = add_command("restore", "set up a workspace from a snapshot", _restore)
    restore_cmd.add_argument(
        "snapshot", help="a folder with one Parquet file or folder per table"
    )
    restore_cmd.add_argument(
        "--tables", nargs="+", choices=restore.ALL_TABLES, default=restore.ALL_TABLES
    )

    add_pages_cmd = add_command(
        "add-pages", "append fetched pages for the next daily run", _add_pages
    )
    add_pages_cmd.add_argument("pages", help="a Parquet file or folder")

    daily_cmd = add_command("daily", "extract, retry, load and report", _run_daily)
    daily_cmd.add_argument("--as-of", **as_of_kwargs)

    load_cmd = add_command("load", "load the drop folder into the store", _load)
    load_cmd.add_argument(
        "--reprocess",
        action="store_true",
        help="also read the files that are marked done",
    )
    load_cmd.add_argument(
        "--no-geocode",
        dest="geocode",
        action="store_false",
        help="leave new addresses for a refresh",
    )
    load_cmd.add_argument(
        "--min-filled-pct",
        type=int,
        default=0,
        help="store nothing if a required column is emptier",
    )

    drain_cmd = add_command(
        "drain", "load a backlog in bounded batches and archive it", _drain
    )
    drain_cmd.add_argument(
        "--max-files", type=int, default=10, help="the most scrape runs in one batch"
    )

    watch_cmd = add_command("watch", "load scrape files as they arrive", _watch)
    watch_cmd.add_argument(
        "--every", help="such as '1 minute'; without it, load what is there and stop"
    )

    stream_cmd = add_command(
        "stream",
        "run a streaming job on the Parquet files that arrive in a folder",
        _stream,
    )
    stream_cmd.add_argument("job", choices=STREAMS)
    stream_cmd.add_argument(
        "inbox", help="a folder of readings, or of fetched pages for open-failures"
    )
    stream_cmd.add_argument(
        "--every",
        help="such as '1 minute'; without it, catch up, show the result and stop",
    )

    report_cmd = add_command(
        "report",
        "rebuild the report",
        lambda w, o: report.build_report(w, o.as_of, o.street),
    )
    report_cmd.add_argument("--as-of", **as_of_kwargs)
    report_cmd.add_argument(
        "--street", default=WATCHED_STREET, help="the street to watch"
    )

    show_cmd = add_command(
        "show",
        "print the first rows of a report table",
        lambda w, o: report.read_report(w, o.table),
    )
    show_cmd.add_argument("table", help="such as daily_net_flow")

    publish_cmd = add_command(
        "publish",
        "publish the store as bucketed tables, and show listing histories",
        _publish,
    )
    publish_cmd.add_argument(
        "--prefix",
        default=publish.PREFIX,
        help="starts the tables' names, as in 'market.'",
    )
    publish_cmd.add_argument(
        "--buckets", type=int, help="by default the number of shuffle partitions"
    )

    fit_cmd = add_command(
        "fit", "fit price models from formulas on the sales, and save them", _fit
    )
    fit_cmd.add_argument(
        "--model", nargs=2, action="append", required=True, metavar=("NAME", "FORMULA")
    )

    predict_cmd = add_command(
        "predict",
        "write every modelled listing's predictions by saved models",
        _predict,
    )
    predict_cmd.add_argument("output", help="a new Parquet folder")
    predict_cmd.add_argument("names", nargs="+")

    migrate_cmd = add_command(
        "migrate", "replace the store by the content of two CSV files", _migrate
    )
    migrate_cmd.add_argument("listings_csv")
    migrate_cmd.add_argument("postal_csv")
    migrate_cmd.add_argument("--minimum-rows", type=int, default=migrate.MINIMUM_ROWS)
    migrate_cmd.add_argument(
        "--null-marker",
        default=UNUSED_NULL_MARKER,
        help="a text that stands for null, such as NA",
    )
    migrate_cmd.add_argument(
        "--single-line",
        action="store_true",
        help="no cell has a line break, which saves a pass",
    )

    rebuild_cmd = add_command(
        "rebuild",
        "recover a lost store in a new workspace from its raw sources",
        _rebuild,
    )
    rebuild_cmd.add_argument(
        "snapshot",
        help="a folder with the flat file, postal codes, scrape lines and gazetteer",
    )

    backfill_cmd = add_command(
        "backfill",
        "add columns for new field labels and fill them from all scrape files",
        _backfill,
    )
    backfill_cmd.add_argument(
        "--label", nargs=2, action="append", required=True, metavar=("LABEL", "COLUMN")
    )

    add_command(
        "compact",
        "merge each table's appends into one write",
        lambda w, _: maintain.compact(w),
    )
    add_command(
        "upsert",
        "merge the pending files' attributes into the stored properties",
        _upsert,
    )
    add_command(
        "audit",
        "check the store's keys and links",
        lambda w, _: maintain.audit_store(w),
    )
    add_command(
        "repair",
        "remove rows with null or repeated keys",
        lambda w, _: maintain.repair_keys(w),
    )
    add_command(
        "refresh-geocodes",
        "look up addresses without coordinates again",
        _refresh_geocodes,
    )
    return parser


def _restore(workspace: Workspace, options: argparse.Namespace) -> None:
    restore.restore(
        workspace, Snapshot(workspace.spark, options.snapshot), options.tables
    )


def _add_pages(workspace: Workspace, options: argparse.Namespace) -> None:
    workspace.pages.append(workspace.spark.read.parquet(options.pages))


def _run_daily(workspace: Workspace, options: argparse.Namespace) -> DataFrame:
    return daily.run_daily(workspace.spark, workspace.root, options.as_of)


def _load(workspace: Workspace, options: argparse.Namespace) -> DataFrame:
    load_kwargs = {
        name: getattr(options, name)
        for name in ("reprocess", "geocode", "min_filled_pct")
    }
    return load.load_drop_folder(workspace, **load_kwargs).rows_added.orderBy(
        "source_file", "table_name"
    )


def _drain(workspace: Workspace, options: argparse.Namespace) -> DataFrame:
    return drain_drop_folder(workspace, options.max_files).orderBy(
        "batch_no", "source_file", ascending=False
    )


def _publish(workspace: Workspace, options: argparse.Namespace) -> DataFrame:
    publish.publish_store(workspace, options.prefix, options.buckets)
    return publish.read_published_histories(workspace.spark, options.prefix)


def _build_features(workspace: Workspace) -> DataFrame:
    return build_model_features(workspace.updates.read(), workspace.properties.read())


def _fit(workspace: Workspace, options: argparse.Namespace) -> DataFrame:
    return models.fit_formulas(
        workspace, _build_features(workspace), dict(options.model)
    )


def _predict(workspace: Workspace, options: argparse.Namespace) -> None:
    models.predict_with_saved_models(
        workspace, _build_features(workspace), options.names
    ).write.parquet(options.output)


def _rebuild(workspace: Workspace, options: argparse.Namespace) -> DataFrame:
    return (
        rebuild.rebuild_store(workspace, Snapshot(workspace.spark, options.snapshot))
        .groupBy("loc_bin")
        .count()
    )


def _backfill(workspace: Workspace, options: argparse.Namespace) -> DataFrame:
    labels = dict(options.label)
    return maintain.backfill_labels(workspace, labels).agg(
        dict.fromkeys(labels.values(), "count")
    )


def _watch(workspace: Workspace, options: argparse.Namespace) -> None:
    _run_stream(scrape_ingest(workspace), options.every)


def _stream(workspace: Workspace, options: argparse.Namespace) -> DataFrame:
    job = build_named_stream(workspace, options.job, options.inbox)
    _run_stream(job, options.every)
    return job.result()


def _run_stream(job: StreamJob, every: str | None) -> None:
    job.start(
        **({"processingTime": every} if every else {"availableNow": True})
    ).awaitTermination()


def _migrate(workspace: Workspace, options: argparse.Namespace) -> DataFrame:
    csv_paths = options.listings_csv, options.postal_csv
    return migrate.migrate(
        workspace,
        *csv_paths,
        options.minimum_rows,
        options.null_marker,
        not options.single_line,
    )


def _upsert(workspace: Workspace, _options: argparse.Namespace) -> DataFrame:
    return (
        maintain.upsert_properties(workspace, load.clean_drop_folder(workspace))
        .groupBy("merge_action")
        .count()
    )


def _refresh_geocodes(workspace: Workspace, _options: argparse.Namespace) -> DataFrame:
    return (
        maintain.refresh_geocodes(workspace).groupBy("merge_action", "matched").count()
    )
