"""Reference DuckDB statements that the queries are tested against.

A statement reads the snapshot's tables as views. Its first line may declare dependencies on other
statements, as in ``-- uses: market_transitions``.
"""

from pathlib import Path

USES_DIRECTIVE = "-- uses:"

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def has_sql(name: str) -> bool:
    return name in _SQL_FILES


def build_sql(name: str) -> str:
    """Build the named statement, with its transitive dependencies as common table expressions."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{_read_sql(cte_name)})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _read_sql(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    first_line = _read_sql(name).partition("\n")[0]
    direct_deps = (
        first_line.removeprefix(USES_DIRECTIVE).replace(",", " ").split()
        if first_line.startswith(USES_DIRECTIVE)
        else []
    )
    return list(
        dict.fromkeys(
            [
                *(
                    cte_name
                    for dep in direct_deps
                    for cte_name in _resolve_dependencies(dep)
                ),
                name,
            ]
        )
    )
