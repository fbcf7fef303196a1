"""Column helpers shared by the other expression modules."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache, wraps

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    equal_null,
    get,
    lit,
    sort_array,
    transform,
)

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def reusable(build: Callable[..., Column]) -> Callable[..., Column]:
    """Memoize an expression builder for string arguments, since each node costs a JVM call."""
    cached_build = lru_cache(build)

    @wraps(build)
    def wrapper(*args: ColumnOrName) -> Column:
        is_cacheable = all(isinstance(arg, str) for arg in args)
        return (cached_build if is_cacheable else build)(*args)

    return wrapper


@reusable
def text_array(*texts: str) -> Column:
    return lit(list(texts)).cast("array<string>")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating an expensive ``value`` once however often it is used."""
    return get(transform(array(value), body), 0)


def max_per_key(entries: Column) -> Column:
    """Sort an array of structs whose first field is ``key``, keeping the maximum per key."""
    return let(
        sort_array(entries),
        lambda ordered: F.filter(
            ordered,
            lambda entry, i: ~equal_null(entry["key"], get(ordered, i + 1)["key"]),
        ),
    )
