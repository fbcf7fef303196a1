"""The current database inventory, maintained from repeated scans that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from estate_audit.reports.databases import DATABASE_NAME_COLUMNS
from estate_audit.storage.keyed_table import KeyedTable

_LATEST_SCAN_COLUMNS = {
    "record_no": "bigint",
    "product_edition": "string",
    "product_version": "string",
    "full_version": "string",
    "instance_status": "string",
    "source": "string",
}


def inventory_table(spark: SparkSession, path: str) -> KeyedTable:
    columns = {
        **dict.fromkeys(DATABASE_NAME_COLUMNS, "string"),
        **_LATEST_SCAN_COLUMNS,
        "first_seen": "timestamp",
        "last_seen": "timestamp",
        "sightings": "bigint",
    }
    return KeyedTable(spark, path, DATABASE_NAME_COLUMNS, columns)


def merge_scans(table: KeyedTable, batch_id: int, installed: DataFrame) -> None:
    """Upsert scan records, counting all of them but keeping only the latest one's attributes.

    Records without a timestamp are treated as the oldest.
    """
    latest_expr = f"max(struct(collected_at AS last_seen, {', '.join(_LATEST_SCAN_COLUMNS)})) AS newest"
    incoming = installed.groupBy(*DATABASE_NAME_COLUMNS).agg(
        expr(latest_expr),
        expr("min(collected_at) AS first_seen"),
        expr("count(*) AS sightings"),
    )
    is_newer = (
        "struct(new.last_seen, new.record_no) > struct(old.last_seen, old.record_no)"
    )
    update_exprs = {
        **{
            name: f"if({is_newer}, new.{name}, old.{name})"
            for name in _LATEST_SCAN_COLUMNS
        },
        "first_seen": "least(new.first_seen, old.first_seen)",
        "last_seen": "greatest(new.last_seen, old.last_seen)",
        "sightings": "new.sightings + old.sightings",
    }
    table.merge(batch_id, incoming.select("*", "newest.*"), update=update_exprs)
