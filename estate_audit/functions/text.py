"""Normalization of names and other free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    expr,
    lit,
    lower,
    regexp_like,
    substring,
    when,
)

from estate_audit.functions.columns import ColumnOrName, column, reusable

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Placeholder that exporters write for missing values.
PLACEHOLDER = "nan"


def strip(text: ColumnOrName) -> Column:
    """Trim leading and trailing whitespace, including tabs and non-breaking spaces."""
    text = column(text)
    # Trimming by a character set is slow, and most names start and end in visible ASCII.
    last_byte = substring(text.cast("binary"), -1, 1)
    is_trimmed = text.between("!", "~") & last_byte.cast("string").between("!", "~")
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITE_SPACE)))


@reusable
def fold(name: ColumnOrName) -> Column:
    """Trim and lowercase a name for matching across sources."""
    return lower(strip(name))


def is_white_space(text: ColumnOrName) -> Column:
    """Check whether the text is null, empty or whitespace-only."""
    return coalesce(regexp_like(text, lit(rf"\A[{WHITE_SPACE}]*+\z")), lit(True))


def named(*columns: str) -> Column:
    """Return a predicate requiring all the columns to be non-null and non-empty."""
    return expr(" AND ".join(f"{name} <> ''" for name in columns))
