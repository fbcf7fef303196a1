"""Sessionization of each device's collector records based on an inactivity gap."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lag, lit, unix_micros, when

from estate_audit.functions.dates import time_bucket
from estate_audit.operators.relational import skew_aware_join
from estate_audit.reports.evidence import with_database_key
from estate_audit.schemas import EVIDENCE
from estate_audit.sources.exports import read_from_folder
from estate_audit.storage.files import resolve_output_dir
from estate_audit.storage.keyed_table import KeyedTable
from estate_audit.streaming.job import StreamJob
from estate_audit.streaming.ledger import RANGE_WIDTH, DeduplicationLedger

SESSION_GAP_SECONDS = 30 * 60

_SPAN_COLUMNS = {
    "started_at": "timestamp",
    "ended_at": "timestamp",
    "records": "bigint",
}
_SPAN_MERGE_EXPRS = {
    "started_at": "least(old.started_at, new.started_at)",
    "ended_at": "greatest(old.ended_at, new.ended_at)",
    "records": "old.records + new.records",
}
_ACTIVITY_KEY = {"device_key": "string", "slot": "bigint", "db_key": "string"}


class CollectionSessions(StreamJob):
    """Maintains each device's sessions, including open ones, with no limit on late data.

    Spark's session windows only emit sessions closed by a watermark. This job instead aggregates
    records into time buckets as wide as the gap, since records in one bucket always share a
    session. Sessions for the devices in a batch are then rebuilt from their buckets, so a late
    record can merge two sessions.
    """

    export = EVIDENCE.only(["device_name", "database_name"])

    def __init__(
        self, spark: SparkSession, folder: str, range_width: int = RANGE_WIDTH
    ):
        super().__init__(spark, folder)
        self.ledger = DeduplicationLedger(spark, f"{folder}/ledger", range_width)
        create_device_table = partial(
            KeyedTable, spark, locality="xxhash64(device_key)"
        )
        self._activity = create_device_table(
            f"{folder}/activity", list(_ACTIVITY_KEY), _ACTIVITY_KEY | _SPAN_COLUMNS
        )
        columns = {"device_key": "string", **_SPAN_COLUMNS, "database_count": "bigint"}
        self._sessions = create_device_table(
            f"{folder}/sessions", ["device_key", "started_at"], columns
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        records_df = (
            with_database_key(batch_df)
            .filter("collected_at IS NOT NULL AND device_key <> ''")
            .select("record_no", "collected_at", "device_key", "db_key")
        )
        new_activity_df = (
            self.ledger.admit(batch_id, records_df)
            .groupBy(
                "device_key",
                time_bucket("collected_at", SESSION_GAP_SECONDS).alias("slot"),
                "db_key",
            )
            .agg(
                expr("min(collected_at) AS started_at"),
                expr("max(collected_at) AS ended_at"),
                expr("count(*) AS records"),
            )
        )
        self._activity.merge(batch_id, new_activity_df, update=_SPAN_MERGE_EXPRS)
        changed_devices_df = (
            self._activity.changes(batch_id).select("device_key").distinct()
        )
        activity_df = self._activity.read_groups(changed_devices_df, batch_id)
        self._sessions.replace(batch_id, _sessions(activity_df), changed_devices_df)

    def result(self) -> DataFrame:
        return self._sessions.read()


def _sessions(activity_df: DataFrame) -> DataFrame:
    """Merge each device's time buckets into sessions.

    The window holds one row per bucket, regardless of how many records and databases a device has.
    """
    device_window = Window.partitionBy("device_key").orderBy("slot")
    gap_micros = unix_micros("started_at") - unix_micros(
        lag("ended_at").over(device_window)
    )
    is_session_start = coalesce(gap_micros > SESSION_GAP_SECONDS * 1_000_000, lit(True))
    session_ids_df = (
        activity_df.groupBy("device_key", "slot")
        .agg(expr("min(started_at) AS started_at"), expr("max(ended_at) AS ended_at"))
        .withColumn("session", when(is_session_start, col("slot")))
        .select(
            "device_key", "slot", F.max("session").over(device_window).alias("session")
        )
    )
    return (
        skew_aware_join(activity_df, session_ids_df, ["device_key", "slot"], "inner")
        .groupBy("device_key", "session")
        .agg(
            expr("min(started_at) AS started_at"),
            expr("max(ended_at) AS ended_at"),
            expr("sum(records) AS records"),
            expr("count(DISTINCT db_key) AS database_count"),
        )
    )


def stream_collection_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the evidence in ``data_dir`` into sessions showing device scan times and coverage."""
    job = CollectionSessions(
        spark, resolve_output_dir(spark, output_dir, "collection-sessions")
    )
    return job.backfill(read_from_folder(spark, data_dir, EVIDENCE))
