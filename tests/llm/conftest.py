import duckdb
import pyarrow as pa
import pytest

from tests.llm.samples import EDGE_CASE_ROWS, documents, with_conflicting_columns


@pytest.fixture(scope="package")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="package")
def run_sql(corpus_dir):
    """Return a function that runs a DuckDB statement against the corpus."""

    def run(statement: str) -> pa.Table:
        with duckdb.connect() as connection:
            for table in ("documents", "labels", "embeddings"):
                connection.execute(
                    f"CREATE VIEW {table} AS FROM '{corpus_dir}/{table}.parquet'"
                )
            return pa.table(connection.sql(statement))

    return run


@pytest.fixture
def odd_docs(spark):
    """Return ``EDGE_CASE_ROWS`` as a DataFrame with extra columns whose names collide with operator-generated ones."""
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture
def no_docs(spark):
    return documents(spark, [])
