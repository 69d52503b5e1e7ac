"""Reference implementations in plain DuckDB SQL, used to cross-check query results.

The statements live in each package's `sql` folder and read the dataset's tables by name. A statement
declares its dependencies in a `-- uses:` line, and can override a transitive dependency by aliasing
another statement, as in `-- uses: raw=replayed_raw, daily_prices`. Dependencies in a `-- apart:`
line are each resolved in their own scope, so two of them can bind the same name differently.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _add_dependencies(name: str, ctes: dict[str, str]) -> None:
    for line in re.findall(r"^-- apart: (.+)$", _load_statements()[name], re.MULTILINE):
        ctes.update(
            {dependency: expected_sql(dependency) for dependency in line.split(", ")}
        )
    for line in re.findall(r"^-- uses: (.+)$", _load_statements()[name], re.MULTILINE):
        for dependency in line.split(", "):
            alias, _, source = dependency.partition("=")
            if alias not in ctes:
                _add_dependencies(source or alias, ctes)
                ctes[alias] = _load_statements()[source or alias]


def expected_sql(name: str) -> str:
    """Return the named statement as a standalone query, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}
    _add_dependencies(name, ctes)
    ctes["expected"] = _load_statements()[name]
    return (
        "WITH "
        + ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in ctes.items())
        + "\nSELECT * FROM expected"
    )
