"""Incrementally maintained table of the highest-priority result per database and option."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from estate_audit.reports.evidence import FINDING_KEY
from estate_audit.storage.keyed_table import KeyedTable

IS_STRONGER = "new.priority > old.priority"
# A scan covers a whole device, so colocate each device's rows in one partition.
DEVICE_LOCALITY = "xxhash64(device_key)"


def findings_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the findings table. All versions are retained because they form the delivery log."""
    columns = {**dict.fromkeys(FINDING_KEY, "string"), "priority": "int"}
    return KeyedTable(
        spark, path, FINDING_KEY, columns, DEVICE_LOCALITY, keep_versions=None
    )


def merge_delivery(table: KeyedTable, batch_id: int, findings: DataFrame) -> None:
    """Upsert findings, updating only on a higher priority, and log the outcome for every key."""
    table.merge(batch_id, findings, update_when=IS_STRONGER, log_unchanged=True)


def delivery_log(table: KeyedTable) -> DataFrame:
    """Return inserted, updated and unchanged key counts and the resulting table size per batch."""
    batch_counts = (
        table.changes()
        .groupBy(expr("_batch AS batch"))
        .agg(
            expr("count_if(_change = 'insert') AS inserted"),
            expr("count_if(_change = 'update') AS strengthened"),
            expr("count_if(_change = 'none') AS unchanged"),
        )
    )
    running_total = "aggregate(log, 0L, (n, other) -> n + if(other.batch <= batch, other.inserted, 0))"
    return (
        batch_counts.selectExpr("collect_list(struct(*)) AS log")
        .selectExpr("inline(log)", "log")
        .withColumn("table_rows", expr(running_total))
        .drop("log")
    )
