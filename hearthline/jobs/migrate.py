"""One-off migration from the legacy flat listings file to the store."""

from pyspark.sql import DataFrame

from hearthline.plans import migration
from hearthline.schemas import (
    LEGACY_LISTINGS_SCHEMA,
    LONG,
    POSTAL_CODES_SCHEMA,
    STRING,
    struct,
)
from hearthline.session import run_concurrently
from hearthline.sources.csv_files import UNUSED_NULL_MARKER, read_csv
from hearthline.sources.drop_folder import PENDING
from hearthline.sources.literal import create_local_df
from hearthline.sources.scratch import materialize
from hearthline.sources.workspace import Workspace

# A listings file with this many rows or fewer is assumed to be truncated or the wrong file.
MINIMUM_ROWS = 30_000

MIGRATION_REPORT_SCHEMA = struct(table_name=STRING, source_rows=LONG, rows_written=LONG)


def migrate(
    workspace: Workspace,
    listings_csv: str,
    postal_csv: str,
    minimum_rows: int = MINIMUM_ROWS,
    null_marker: str = UNUSED_NULL_MARKER,
    multi_line: bool = True,
) -> DataFrame:
    """Overwrite the store's four tables from the two CSV files, and report the row counts.

    Both files are read in full before any table is written. The legacy file already contains everything
    scraped so far, so pending files in the drop folder are marked done. See ``read_csv`` for the options.
    """
    spark = workspace.spark
    legacy, postal_codes = run_concurrently(
        spark,
        lambda: materialize(
            read_csv(
                spark, listings_csv, LEGACY_LISTINGS_SCHEMA, null_marker, multi_line
            )
        ),
        lambda: materialize(
            read_csv(spark, postal_csv, POSTAL_CODES_SCHEMA, null_marker, multi_line)
        ),
    )
    legacy_count, postal_count = run_concurrently(
        spark, legacy.count, postal_codes.count
    )
    if legacy_count <= minimum_rows:
        raise ValueError(
            f"{listings_csv} has {legacy_count} rows; a migration needs more than {minimum_rows}"
        )

    rows_written = replace_store(workspace, legacy, postal_codes)
    workspace.drop_folder.mark_done(workspace.drop_folder.names_in(PENDING))
    report = zip(
        rows_written,
        [postal_count, *[legacy_count] * 3],
        rows_written.values(),
        strict=True,
    )
    return create_local_df(spark, report, MIGRATION_REPORT_SCHEMA)


def replace_store(
    workspace: Workspace, legacy: DataFrame, postal_codes: DataFrame
) -> dict[str, int]:
    """Overwrite the postal codes and the three store tables from the legacy data; return row counts by table name."""
    legacy_with_ids = materialize(migration.with_legacy_ids(legacy))
    postals, properties, updates, geocodes = workspace.postals, *workspace.store_tables
    row_counts = run_concurrently(
        workspace.spark,
        lambda: (
            postals.name,
            postals.replace(migration.get_province_postal_codes(postal_codes)).count(),
        ),
        lambda: (
            properties.name,
            properties.rebuild(
                migration.extract_legacy_properties(legacy_with_ids)
            ).count(),
        ),
        lambda: (
            updates.name,
            updates.rebuild(migration.extract_legacy_updates(legacy_with_ids)).count(),
        ),
        lambda: (
            geocodes.name,
            geocodes.rebuild(
                migration.extract_legacy_geocodes(legacy_with_ids)
            ).count(),
        ),
    )
    return dict(row_counts)
