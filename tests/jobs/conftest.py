from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter

from hearthline.sources.location import Location


@pytest.fixture
def stopped_at():
    """Inject a failure just before a commit or move to a path containing the given text, and expect the block to raise."""

    @contextmanager
    def inject_failure(path_fragment: str):
        write_text = Location.write_text
        move_to = Location.move_to

        def fail_on_match(location: Location) -> Location:
            if path_fragment in location.path:
                raise RuntimeError("stopped by the test")
            return location

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(
                Location,
                "write_text",
                lambda self, content: write_text(fail_on_match(self), content),
            )
            patch.setattr(
                Location,
                "move_to",
                lambda self, target: move_to(self, fail_on_match(target)),
            )
            yield

    return inject_failure


@pytest.fixture
def written_plans(monkeypatch, configure) -> list[str]:
    """Capture the physical plan of each Parquet write as it happens, without truncating scan paths."""
    configure({"spark.sql.maxMetadataStringLength": "10000"})
    plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return plans
