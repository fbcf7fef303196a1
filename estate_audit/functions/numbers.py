"""Integer parsing for unvalidated text, and null-safe sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nullif, regexp_extract, regexp_substr

from estate_audit.functions.columns import ColumnOrName


def parse_truncated_int(text: ColumnOrName) -> Column:
    """Parse a decimal, truncating toward zero: ``' 8.7'`` is 8; ``'8d'`` and overflows are null."""
    integer_part = regexp_extract(text, r"\A *+([+-]?[0-9]++)(?:\.[0-9]++)? *+\z", 1)
    return nullif(integer_part, lit("")).try_cast("bigint")


def parse_digits_or_default(text: ColumnOrName, default: int) -> Column:
    """Parse a digits-only string as a bigint, falling back to ``default``."""
    digits = regexp_substr(text, lit(r"\A[0-9]++\z"))
    return coalesce(digits.try_cast("bigint"), lit(default))


def total(values: ColumnOrName) -> Column:
    """Sum the values, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(values), lit(0))
