"""Tests for the counts returned by the daily job."""

from hearthline.jobs.daily import run_daily
from tests.builders import page, table
from tests.helpers import collect_tuples, utc
from tests.jobs.test_batch_jobs import make_fetch


def test_daily_run_reuses_store_row_counts_from_report(spark, workspace, monkeypatch):
    # Synthetic rows with null and duplicate keys (all of which are counted), plus a page fetched twice.
    workspace.properties.replace(
        table(spark, "listing_properties", [{"prop_id": 1}, {"prop_id": 1}, {}])
    )
    workspace.updates.replace(
        table(spark, "listing_updates", [{"update_id": 1}, {"update_id": 1}, {}, {}])
    )
    pages = [
        make_fetch("2020-09-07 09:00", url_id, html)
        for url_id, html in [(1, page()), (1, page()), (2, None), (3, "")]
    ]
    workspace.pages.append(table(spark, "listing_pages", pages))

    df_class, counted_files = type(spark.range(0)), []
    original_count = df_class.count
    monkeypatch.setattr(
        df_class,
        "count",
        lambda df: counted_files.extend(df.inputFiles()) or original_count(df),
    )
    assert dict(
        collect_tuples(run_daily(spark, workspace.root, utc("2020-09-07 14:00")))
    ) == {
        "pages_scraped": 1,
        "pages_failed": 2,
        "urls_recovered": 0,
        "listing_properties": 4,
        "listing_updates": 5,
        "geocodes": 1,
    }
    assert not [path for path in counted_files if "/store/listing_" in path]
