"""Test the queries that parse HTML against the standard library parser."""

from collections import Counter
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hearthline.sources.snapshot import TABLE_SCHEMAS
from tests import brute_force
from tests.builders import write_snapshot
from tests.helpers import assert_same_rows, by_sql, collect_dicts


@pytest.fixture(scope="module")
def extracted(results):
    return brute_force.page_records(results.stored("listing_pages"))


def test_extract_page_records(results, extracted):
    assert_same_rows(results["extract_page_records"], extracted)


def test_retry_failed_urls(results, extracted):
    fetch_dates = {
        fetch["fetch_id"]: fetch["fetched_at"].date()
        for fetch in results.stored("listing_pages")
    }
    first_fetches = {
        (row["url"], fetch_dates[row["fetch_id"]]): row for row in reversed(extracted)
    }
    unarchived_failures = [
        row for row in results.stored("failed_urls") if not row["archived"]
    ]
    failure_counts = Counter(
        (row["failed_on"], row["url"].strip(" ")) for row in unarchived_failures
    )
    expected = []
    for (day, url), count in failure_counts.items():
        route = (
            "cutsheet"
            if "cutsheet" in url
            else "property" if "property" in url else "unknown"
        )
        retry = (
            {}
            if route == "unknown"
            else first_fetches.get((url, day + timedelta(1)), {})
        )
        outcome = {None: "not_fetched", "scraped": "recovered"}.get(
            retry.get("outcome"), "failed_again"
        )
        expected.append(
            {
                "failed_on": day,
                "url": url,
                "times_logged": count,
                "retry_on": day + timedelta(1),
                "route": route,
            }
            | {
                "fetch_id": retry.get("fetch_id"),
                "outcome": "unroutable" if route == "unknown" else outcome,
            }
        )
    assert_same_rows(results["retry_failed_urls"], expected)


def test_open_failures(results):
    successes, failures = {}, {}
    for fetch in results.stored("listing_pages"):
        times_by_url = (
            successes if brute_force.extract_valid_title(fetch["html"]) else failures
        )
        times_by_url.setdefault(fetch["url"], []).append(fetch["fetched_at"])
    expected = []
    for url, failure_times in failures.items():
        last_success = max(successes.get(url, []), default=None)
        if open_failures := [
            time
            for time in failure_times
            if last_success is None or time > last_success
        ]:
            time_range = {
                "first_failed": min(open_failures),
                "last_failed": max(open_failures),
            }
            expected.append(
                {
                    "url": url,
                    "n_open": len(open_failures),
                    **time_range,
                    "last_success": last_success,
                }
            )
    assert_same_rows(results["stream_open_failures"], expected)


def test_daily_run_loads_scraped_records_as_additional_files(
    results, extracted, tmp_path
):
    tables = {
        name: pq.read_table(f"{results.data_dir}/{name}.parquet")
        for name in TABLE_SCHEMAS
    }
    raw_lines = [
        line
        for row in extracted
        if row["record_line"]
        for line in row["record_line"].split("\n")
    ]
    new_rows = [
        {"line_id": line_id, "source_file": "listings_209901010.csv", "raw_line": line}
        for line_id, line in enumerate(raw_lines, start=10**9)
    ]
    tables["scrape_lines"] = pa.Table.from_pylist(
        results.stored("scrape_lines") + new_rows
    )
    load_summary = collect_dicts(
        by_sql("load_scrape_files", write_snapshot(tmp_path, tables))
    )

    outcomes = Counter(
        row["outcome"]
        for row in extracted + collect_dicts(results["retry_failed_urls"])
    )
    assert {
        row["measure"]: row["n"] for row in collect_dicts(results["daily_run"])
    } == {
        "pages_scraped": outcomes["scraped"],
        "pages_failed": outcomes["failed"],
        "urls_recovered": outcomes["recovered"],
        **{row["table_name"]: row["rows_after"] for row in load_summary},
    }
