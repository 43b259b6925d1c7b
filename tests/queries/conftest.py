from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.builders import write_corrupted_snapshot
from tests.helpers import all_queries, to_pandas, by_sql, collect_dicts


class QueryResults:
    """Query results for one snapshot. Queries run concurrently because small inputs leave most cores idle."""

    def __init__(
        self,
        spark,
        data_dir: str,
        pool: ThreadPoolExecutor,
        names: list[str] | None = None,
    ):
        queries = all_queries()

        def run_query(name: str) -> pa.Table:
            return queries[name](spark, data_dir).toArrow()

        self.data_dir = data_dir
        self._futures = {
            name: pool.submit(run_query, name) for name in names or queries
        }

    def __getitem__(self, name: str) -> pa.Table:
        return self._futures[name].result()

    def frame(self, name: str) -> pd.DataFrame:
        return to_pandas(self[name])

    def by_sql(self, name: str) -> pd.DataFrame:
        return to_pandas(by_sql(name, self.data_dir))

    def stored(self, table_name: str) -> list[dict]:
        return collect_dicts(pq.read_table(f"{self.data_dir}/{table_name}.parquet"))


@pytest.fixture(scope="package")
def results(spark, data_root, tmp_path_factory, pytestconfig) -> Iterator[QueryResults]:
    snapshot = pytestconfig.getoption("snapshot")
    data_dir = (
        data_root / snapshot
        if snapshot
        else write_corrupted_snapshot(
            data_root / "sf0.01", tmp_path_factory.mktemp("odd")
        )
    )
    pool = ThreadPoolExecutor(4)
    yield QueryResults(spark, str(data_dir), pool)
    pool.shutdown(cancel_futures=True)
