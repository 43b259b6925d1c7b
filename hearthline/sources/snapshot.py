"""A snapshot: a read-only folder with one Parquet file or folder per input table."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from hearthline import schemas
from hearthline.schemas import ROW_NO_SCHEMA, struct
from hearthline.sources.location import Location
from hearthline.sources.workspace import StoreState

# The default as-of timestamp for reports. The system clock is never used.
DEFAULT_AS_OF = datetime(2020, 9, 7, 14, tzinfo=timezone.utc)

TABLE_SCHEMAS = {
    "listing_pages": schemas.PAGES_SCHEMA,
    "failed_urls": schemas.FAILED_URLS_SCHEMA,
    "scrape_lines": schemas.SCRAPE_LINES_SCHEMA,
    "listing_updates": struct(ROW_NO_SCHEMA, schemas.UPDATES_SCHEMA),
    "listing_properties": struct(ROW_NO_SCHEMA, schemas.PROPERTIES_SCHEMA),
    "geocodes": struct(ROW_NO_SCHEMA, schemas.GEOCODES_SCHEMA),
    "gazetteer": schemas.GAZETTEER_SCHEMA,
    "legacy_listings": schemas.LEGACY_LISTINGS_SCHEMA,
    "postal_codes": schemas.POSTAL_CODES_SCHEMA,
    "sentiment_lexicon": schemas.LEXICON_SCHEMA,
}

# The typical size of a Parquet row group. Each row group is read by a single task.
ROW_GROUP_BYTES = 128 * 2**20


class Snapshot:
    """Reads the tables of one snapshot folder with their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Location(spark, folder)

    def location(self, table: str) -> Location:
        return self.folder / f"{table}.parquet"

    def __getitem__(self, table: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(
            self.location(table).path
        )

    def updates_and_properties(self) -> tuple[DataFrame, DataFrame]:
        return self["listing_updates"], self["listing_properties"]

    def store_state(self) -> StoreState:
        return StoreState(*self.updates_and_properties(), self["geocodes"])

    def spread(self, table: str, unique_key: str) -> DataFrame:
        """Read a table, repartitioning it if needed to parallelize expensive per-row work."""
        return repartition_if_small(self[table], self.location(table), unique_key)


def repartition_if_small(
    df: DataFrame, location: Location, unique_key: str
) -> DataFrame:
    """Repartition a table that is too small to give each core a row group. Larger tables are not shuffled."""
    num_files, size_bytes = location.usage()
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, unique_key)
        if max(num_files, size_bytes / ROW_GROUP_BYTES) < parallelism
        else df
    )
