"""Document filtering by id and deterministic sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64

from estate_audit.storage.files import materialize

# A hash table of this many ids, each with one or two numeric values, takes about 100 MB.
BROADCAST_IDS = 2_000_000


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is in ``ids``. Null ids never match."""
    return _join_on_doc_id(docs, ids, "left_semi")


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is null or not in ``ids``."""
    return _join_on_doc_id(docs, ids, "left_anti")


def sample(df: DataFrame, key: str, size: int) -> DataFrame:
    """At most ``size`` rows, drawn evenly by the hash of a column, whatever the partitioning."""
    return df.orderBy(xxhash64(key), key).limit(size)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a narrow numeric table and add a broadcast hint if it is small enough.

    This triggers a count. Broadcasting avoids shuffling the texts that the table is joined with;
    above ``BROADCAST_IDS`` rows, the join shuffles both sides.
    """
    materialized_df = materialize(df, "numbers")
    return (
        broadcast(materialized_df)
        if materialized_df.count() <= BROADCAST_IDS
        else materialized_df
    )


def _join_on_doc_id(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    distinct_ids = broadcast_if_small(ids.select("doc_id").distinct())
    return docs.join(distinct_ids, docs["doc_id"] == distinct_ids["doc_id"], how)
