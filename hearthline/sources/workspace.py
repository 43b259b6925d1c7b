"""The workspace layout of a deployment: inputs, drop folder, store, logs and report."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, monotonically_increasing_id
from pyspark.sql.types import StructType

from hearthline import schemas
from hearthline.schemas import ROW_NO_SCHEMA, STRING, require_columns, struct
from hearthline.sources.drop_folder import DropFolder
from hearthline.sources.location import Location
from hearthline.sources.tables import APPEND, FULL, CommitFolder, StagedWrite, Table

# The columns required to store a property. All other columns are optional.
REQUIRED_PROPERTY_COLUMNS = [
    "prop_id",
    "last_update",
    "address",
    "street",
    "city",
    "postal",
    "url",
    "description",
    "mls_no",
    "pid",
    "list_date",
    "postal_city",
    "loc_bin",
]


class StoreState(NamedTuple):
    """A point-in-time view of the three store tables."""

    updates: DataFrame
    properties: DataFrame
    geocodes: DataFrame


class StoreTable(Table):
    """A store table with an unenforced key and a ``row_no`` column that records insertion order."""

    def __init__(
        self,
        location: Location,
        declared_schema: StructType,
        key: str,
        required: list[str] | None = None,
        sorted_by: str | None = None,
    ):
        super().__init__(location, struct(ROW_NO_SCHEMA, declared_schema), sorted_by)
        self.declared = declared_schema
        self.key = key
        self.required = required or declared_schema.names
        self._file_schemas: dict[int, StructType] = {}

    @property
    def schema(self) -> StructType:
        """The declared schema plus any extra columns in the Parquet files of the latest full write."""
        base_commit = next(
            (commit for commit in self.live() if commit.kind == FULL), None
        )
        if base_commit is None:
            return self._schema
        if base_commit.number not in self._file_schemas:
            self._file_schemas[base_commit.number] = self.spark.read.parquet(
                base_commit.data_path()
            ).schema
        return self._file_schemas[base_commit.number]

    def draft(self, df: DataFrame, tag: str | None = None) -> StagedWrite:
        """Stage an append, numbered after all stored rows. Its metrics include a non-null count per required column."""
        numbered_df = self._completed(df).withColumn("row_no", self.fresh_row_no())
        non_null_counts = (count(name).alias(name) for name in self.required)
        return self._draft(
            APPEND,
            numbered_df,
            self.schema,
            tag,
            F.max("row_no").alias("last_row_no"),
            *non_null_counts
        )

    def insert(self, df: DataFrame) -> DataFrame:
        """Append rows with the declared columns, and return them as stored."""
        return self.read(self.draft(df).publish())

    def rebuild(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with rows that have the declared columns, restarting the ``row_no`` numbering."""
        return self.replace(
            self._completed(df).withColumn("row_no", monotonically_increasing_id() + 1)
        )

    def widen(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df``, evolving the schema to include its extra columns as strings."""
        schema = self.schema
        require_columns(self.name, df.columns, schema.names)
        evolved_schema = struct(
            schema, **{name: STRING for name in df.columns if name not in schema.names}
        )
        return self.read(self._draft(FULL, df, evolved_schema, None).publish())

    def fresh_row_no(self) -> Column:
        """Generate unique row numbers above the stored maximum. Gaps are allowed, so tasks need not coordinate.

        Inserts record their highest number in the commit metadata, so the table is scanned only after a rewrite.
        """
        latest = self.latest()
        recorded_max = latest and latest.notes().get("last_row_no")
        max_row_no = (
            self.read().agg(F.max("row_no")).scalar()
            if recorded_max is None
            else lit(recorded_max).cast("bigint")
        )
        return coalesce(max_row_no, lit(0)) + 1 + monotonically_increasing_id()

    def _completed(self, df: DataFrame) -> DataFrame:
        require_columns(self.name, df.columns, self.required)
        missing_fields = [
            field for field in self.schema if field.name not in df.columns
        ]
        return df.withColumns(
            {field.name: lit(None).cast(field.dataType) for field in missing_fields}
        )


class Workspace:
    """Defines all tables and folders that the jobs read and write under one root folder."""

    def __init__(self, spark: SparkSession, root: object):
        self.spark = spark
        self.root = Location(spark, root)
        inputs = self.root / "inputs"
        store = self.root / "store"
        logs = self.root / "logs"

        self.pages = Table(inputs / "listing_pages", schemas.PAGES_SCHEMA)
        self.gazetteer = Table(inputs / "gazetteer", schemas.GAZETTEER_SCHEMA)
        self.drop_folder = DropFolder(self.root / "drop", self.root / "outbox")

        self.properties = StoreTable(
            store / "listing_properties",
            schemas.PROPERTIES_SCHEMA,
            "prop_id",
            REQUIRED_PROPERTY_COLUMNS,
        )
        self.updates = StoreTable(
            store / "listing_updates",
            schemas.UPDATES_SCHEMA,
            "update_id",
            sorted_by="update_id",
        )
        self.geocodes = StoreTable(
            store / "geocodes", schemas.GEOCODES_SCHEMA, "address"
        )
        self.postals = Table(store / "postals", schemas.POSTALS_SCHEMA)
        self.store_tables = [self.properties, self.updates, self.geocodes]

        self.fetches = Table(
            logs / "fetches",
            schemas.FETCH_LOG_SCHEMA,
            sorted_by="fetch_id",
            dated_by="fetched_on",
        )
        self.open_failures = Table(logs / "open_failures", schemas.FAILURE_LOG_SCHEMA)
        self.archived_failures = Table(
            logs / "archived_failures",
            schemas.FAILURE_LOG_SCHEMA,
            "url",
            dated_by="failed_on",
        )
        self.retries = Table(logs / "retries", schemas.RETRY_LOG_SCHEMA)
        self.rejected_lines = Table(
            logs / "rejected_lines",
            schemas.REJECTED_LINES_SCHEMA,
            sorted_by="source_file",
        )
        self.orphaned_updates = Table(
            logs / "orphaned_updates", struct(ROW_NO_SCHEMA, schemas.UPDATES_SCHEMA)
        )
        self.loads = Table(logs / "loads", schemas.LOAD_LOG_SCHEMA)

        self.report = CommitFolder(self.root / "report")

    def store_state(self) -> StoreState:
        """Return the current state of the store. Later writes are not visible in the returned DataFrames."""
        return StoreState(
            self.updates.read(), self.properties.read(), self.geocodes.read()
        )
