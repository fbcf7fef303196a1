"""Reference DuckDB SQL for each exact job, written independently of its Spark implementation.

The queries are stored in ``sql`` directories next to the jobs and read each export as a table of
the same name. A query can also reference another by name and apply the macros below to a column.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}

_MACROS = {
    "fold": r"lower(regexp_replace(@, '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g'))",
    "whole": r"TRY_CAST(regexp_extract(@, '^ *([+-]?[0-9]+)(\.[0-9]+)? *$', 1) AS BIGINT)",
    "real_date": "TRY_CAST(regexp_extract(@, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE)",
    "utc": "make_timestamp(epoch_us(@))",
    "symbol_of": "['', '^', '#', '~', '+'][@ + 1]",
}
_MACRO_CALL = re.compile(rf"\b({'|'.join(_MACROS)})\(([\w.]+)\)")
_TABLE_NAME = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def has_definition(name: str) -> bool:
    return name in _SQL_FILES


def definition(name: str) -> str:
    """Return the fully expanded SQL for a job or one of its dependencies."""
    return complete(_SQL_FILES[name].read_text(encoding="utf-8"))


def complete(statement: str) -> str:
    """Prepend the definitions a statement references as CTEs and expand its macros."""
    ctes: dict[str, str] = {}

    def collect_ctes(sql: str) -> None:
        for name in _TABLE_NAME.findall(sql):
            if name in _SQL_FILES and name not in ctes:
                cte_sql = _SQL_FILES[name].read_text(encoding="utf-8")
                collect_ctes(cte_sql)
                ctes[name] = cte_sql

    collect_ctes(statement)
    if ctes:
        cte_clauses = ",\n".join(
            f"{name} AS (\n{cte_sql})" for name, cte_sql in ctes.items()
        )
        statement = f"WITH {cte_clauses}\nSELECT * FROM (\n{statement})"
    return _MACRO_CALL.sub(
        lambda match: _MACROS[match[1]].replace("@", match[2]), statement
    )
