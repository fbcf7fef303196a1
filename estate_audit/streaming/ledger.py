"""Record deduplication across micro-batches, regardless of how late duplicates arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, count_if, expr

from estate_audit.operators.relational import first_per_key
from estate_audit.storage.keyed_table import KeyedTable

# Collectors assign sparse record numbers. For dense numbering, use a width of a few million.
RANGE_WIDTH = 2**32
# Broadcast threshold: a hash table of this many record numbers takes about 100 MB.
BROADCAST_REPEATS = 2_000_000


class DeduplicationLedger:
    """Persists every ``record_no`` seen so far, partitioned by ranges of ``range_width``.

    Records mostly arrive in order, so a batch reads and extends only a few ranges. Unlike a state
    store, the ledger keeps no state on executors between batches.
    """

    def __init__(self, spark: SparkSession, path: str, range_width: int = RANGE_WIDTH):
        columns = {"record_no": "bigint", "has_copies": "boolean"}
        self.numbers = KeyedTable(
            spark, path, ["record_no"], columns, f"record_no DIV {range_width}"
        )

    def admit(self, batch_id: int, records: DataFrame) -> DataFrame:
        """Register a batch and return its previously unseen records, deduplicated.

        Replaying a batch returns the same records. Duplicates are detected from ``record_no``
        alone, so unique records aren't shuffled unless the batch has too many duplicates to
        broadcast.
        """
        valid_df = records.filter("record_no IS NOT NULL")
        batch_keys_df = valid_df.groupBy("record_no").agg(
            expr("count(*) > 1 AS has_copies")
        )
        self.numbers.merge(
            batch_id, batch_keys_df, update_when="false", log_unchanged=True
        )
        changes_df = self.numbers.changes(batch_id)
        is_new = expr("_change = 'insert'")
        is_duplicate = ~is_new | col("has_copies")
        duplicate_count, flag_count = changes_df.agg(
            count_if(is_duplicate), count("has_copies")
        ).first()
        # A batch registered without has_copies flags doesn't identify its duplicates.
        if duplicate_count > BROADCAST_REPEATS or not flag_count:
            new_keys_df = changes_df.filter(is_new).select("record_no")
            return first_per_key(valid_df, ["record_no"]).join(new_keys_df, "record_no")

        duplicate_keys_df, new_duplicate_keys_df = (
            broadcast(changes_df.filter(condition).select("record_no"))
            for condition in (is_duplicate, is_duplicate & is_new)
        )
        unique_df = valid_df.join(duplicate_keys_df, "record_no", "left_anti")
        new_duplicates_df = valid_df.join(
            new_duplicate_keys_df, "record_no", "left_semi"
        )
        return unique_df.unionByName(first_per_key(new_duplicates_df, ["record_no"]))
