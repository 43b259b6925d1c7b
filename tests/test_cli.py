"""Test the CLI commands by running them in sequence on one workspace."""

import re

import pytest

from hearthline import cli
from hearthline.streaming.named import STREAMS, build_named_stream
from tests.builders import BASE_URL, page, table
from tests.helpers import utc


@pytest.fixture
def run(spark, tmp_path, capsys, monkeypatch):
    """Return a function that runs a command on the test workspace and returns its stdout without cell padding."""
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run_command(command: str, *args: object) -> str:
        cli.main([command, str(tmp_path / "work"), *map(str, args)])
        return re.sub(r" *\|", "|", capsys.readouterr().out)

    return run_command


def test_stream_resumes_from_previous_run(spark, tmp_path, run):
    for day, price in [(1, 100.0), (2, 90.0)]:
        reading = {
            "row_no": day,
            "prop_id": 7,
            "datetime": utc(f"2020-06-0{day}"),
            "price": price,
        }
        table(spark, "listing_updates", [reading]).write.parquet(
            str(tmp_path / "inbox" / str(day))
        )
        output = run("stream", "price-alerts", tmp_path / "inbox")
        assert output.count("|90.0|100.0|") == day - 1


@pytest.mark.parametrize("name", STREAMS)
def test_named_stream_is_initially_empty(workspace, folder, name):
    assert (
        build_named_stream(workspace, name, (folder / "inbox").make_folder().path)
        .result()
        .isEmpty()
    )


def test_cli_workflow_end_to_end(spark, data_root, tmp_path, run):
    run("restore", data_root / "sf0.001")
    assert "|inserted|" in run("upsert")
    run("watch")
    assert "listing_updates" not in run("load")
    assert ".done|NULL|" in run("drain", "--max-files", 5)
    assert "|sale_to_ask|" in run("publish", "--prefix", "from_cli_")
    assert "|mine|" in run("fit", "--model", "mine", "price ~ sqft_tla")
    run("predict", tmp_path / "predictions", "mine")
    assert (
        not spark.read.parquet(str(tmp_path / "predictions"))
        .where("predicted > 0")
        .isEmpty()
    )
    assert "|true|" in run("repair")
    assert re.search(r"\|listing_updates\|repeated_key\|\d+\|0\|true\|", run("audit"))
    assert "|kept|false|" in run("refresh-geocodes")

    page_row = {
        "fetch_id": 10**6,
        "fetched_at": utc("2020-09-08 05:00"),
        "run_no": 0,
        "url": BASE_URL,
        "html": page(),
    }
    table(spark, "listing_pages", [page_row]).write.parquet(str(tmp_path / "pages"))
    run("add-pages", tmp_path / "pages")
    assert "|pages_scraped|" in run("daily", "--as-of", "2020-09-08T06:00")
    assert "|2020-09-08|1|0|1|" in run("show", "daily_net_flow")
