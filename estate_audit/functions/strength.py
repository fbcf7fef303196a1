"""Usage strength levels. Jobs use the priority internally and display the symbol."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import count_if, expr, get, ifnull, lit

from estate_audit.functions.columns import ColumnOrName


class Strength(NamedTuple):
    result: str
    priority: int
    symbol: str


# Evidence results from strongest to weakest. Any other result has priority 0 and no symbol.
USED = Strength("used", 4, "+")
HISTORICAL = Strength("historical", 3, "~")
CLONED = Strength("cloned", 2, "#")
VERIFY = Strength("verify", 1, "^")
STRENGTH_LEVELS = (USED, HISTORICAL, CLONED, VERIFY)


def result_priority(result_col: str = "result") -> Column:
    """Map a result column to its priority. Matching ignores case but does not trim whitespace."""
    return _priority_of(
        f"lower({result_col})", {s.result: s.priority for s in STRENGTH_LEVELS}
    )


def priority_symbol(priority_col: ColumnOrName = "priority") -> Column:
    symbols_sql = ", ".join(
        repr(strength.symbol) for strength in reversed(STRENGTH_LEVELS)
    )
    return ifnull(get(expr(f"array('', {symbols_sql})"), priority_col), lit(""))


def symbol_priority(symbol_col: str = "symbol") -> Column:
    return _priority_of(symbol_col, {s.symbol: s.priority for s in STRENGTH_LEVELS})


def has_strength(*strengths: Strength) -> Column:
    """Check whether the ``priority`` column matches any of the given strengths."""
    return expr(f"priority IN ({', '.join(str(s.priority) for s in strengths)})")


def count_per_strength() -> list[Column]:
    """Return one count aggregate per strength, aliased to its result name."""
    return [
        count_if(has_strength(strength)).alias(strength.result)
        for strength in STRENGTH_LEVELS
    ]


def _priority_of(value_expr: str, priorities: dict[str, int]) -> Column:
    branches = " ".join(
        f"WHEN '{text}' THEN {priority}" for text, priority in priorities.items()
    )
    return expr(f"CASE {value_expr} {branches} ELSE 0 END")
