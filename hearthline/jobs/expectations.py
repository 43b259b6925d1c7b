"""Completeness checks that protect the store from page layout changes, which leave required columns null.

The metrics are observed while a load's new rows are written, so validation needs no extra scan.
"""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from hearthline.schemas import BOOLEAN, LONG, STRING, struct
from hearthline.sources.tables import StagedWrite
from hearthline.sources.workspace import StoreTable

FILL_CHECK_SCHEMA = struct(
    table_name=STRING, column_name=STRING, n_rows=LONG, n_filled=LONG, passed=BOOLEAN
)


class FillCheck(NamedTuple):
    """Non-null count of a required column in a table's new rows, and whether it meets the threshold."""

    table_name: str
    column_name: str
    n_rows: int
    n_filled: int
    passed: bool


class LoadValidationError(ValueError):
    """Raised when any of a load's ``checks`` fail. No data from the load is committed."""

    def __init__(self, checks: list[FillCheck]):
        failures = (
            f"{table}.{column} ({n_filled} of {n_rows})"
            for table, column, n_rows, n_filled, passed in checks
            if not passed
        )
        super().__init__(
            f"nothing was stored, since too few new rows fill {', '.join(failures)}"
        )
        self.checks = checks


def validate_completeness(
    writes_to_check: Mapping[StoreTable, StagedWrite],
    min_pct: int,
    all_writes: Iterable[StagedWrite],
) -> list[FillCheck]:
    """Check that every required column in the staged writes is at least ``min_pct`` percent non-null.

    If any check fails, discard ``all_writes`` and raise ``LoadValidationError``. Empty writes pass.
    """
    checks = [
        FillCheck(
            table.name,
            column,
            counts["rows"],
            counts[column],
            100 * counts[column] >= min_pct * counts["rows"],
        )
        for table, (_, counts) in writes_to_check.items()
        for column in table.required
    ]
    if not all(check.passed for check in checks):
        for staged_write in all_writes:
            staged_write.discard()
        raise LoadValidationError(checks)
    return checks
