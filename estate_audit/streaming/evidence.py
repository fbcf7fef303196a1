"""Streaming jobs for evidence ingestion, daily counts and alerts.

Records can be redelivered at any time, so no watermark is used. Jobs that count records
deduplicate them against a persisted ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, expr

from estate_audit.functions.dates import utc_day
from estate_audit.functions.strength import (
    STRENGTH_LEVELS,
    USED,
    count_per_strength,
    has_strength,
    result_priority,
)
from estate_audit.functions.text import fold
from estate_audit.operators.relational import create_empty_df, first_per_key
from estate_audit.reports.evidence import (
    FINDING_KEY,
    build_evidence_report,
    get_option_observations,
)
from estate_audit.schemas import EVIDENCE, to_ddl
from estate_audit.sources.exports import read_from_folder
from estate_audit.storage.files import children, resolve_output_dir
from estate_audit.storage.keyed_table import KeyedTable
from estate_audit.storage.tables import is_complete, write_table
from estate_audit.streaming.job import StreamJob
from estate_audit.streaming.ledger import RANGE_WIDTH, DeduplicationLedger


class EvidenceIngest(StreamJob):
    """Appends each evidence record to a conformed table exactly once."""

    export = EVIDENCE

    def __init__(
        self, spark: SparkSession, folder: str, range_width: int = RANGE_WIDTH
    ):
        super().__init__(spark, folder)
        self.ledger = DeduplicationLedger(spark, f"{folder}/ledger", range_width)
        self._table = f"{folder}/evidence"

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if not is_complete(self.spark, path := f"{self._table}/batch={batch_id}"):
            new_records_df = self.ledger.admit(batch_id, batch_df)
            write_table(
                build_evidence_report(new_records_df, list(EVIDENCE.arrival)), path
            )

    def result(self) -> DataFrame:
        if not children(self.spark, self._table):
            return create_empty_df(self.spark, EVIDENCE.columns)
        return (
            self.spark.read.schema(to_ddl(EVIDENCE.columns))
            .parquet(self._table)
            .drop("batch")
        )


class DailyUsage(StreamJob):
    """Counts records by UTC collection date, option and strength."""

    export = EVIDENCE.only(["option_name", "result"])

    def __init__(
        self, spark: SparkSession, folder: str, range_width: int = RANGE_WIDTH
    ):
        super().__init__(spark, folder)
        self.ledger = DeduplicationLedger(spark, f"{folder}/ledger", range_width)
        key_cols = {"day": "date", "option_key": "string"}
        count_cols = dict.fromkeys(
            ["records", *(strength.result for strength in STRENGTH_LEVELS)], "bigint"
        )
        self._sums = {name: f"old.{name} + new.{name}" for name in count_cols}
        self._counts = KeyedTable(
            spark,
            f"{folder}/daily_usage",
            list(key_cols),
            key_cols | count_cols,
            locality="year(day)",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        records_df = batch_df.filter("collected_at IS NOT NULL").select(
            "record_no",
            utc_day("collected_at").alias("day"),
            fold("option_name").alias("option_key"),
            result_priority().alias("priority"),
        )
        batch_counts_df = (
            self.ledger.admit(batch_id, records_df.filter("option_key <> ''"))
            .groupBy("day", "option_key")
            .agg(expr("count(*) AS records"), *count_per_strength())
        )
        self._counts.merge(batch_id, batch_counts_df, update=self._sums)

    def result(self) -> DataFrame:
        return self._counts.read()


class FirstUseAlerts(StreamJob):
    """Maintains one alert per database and used option, with the earliest record of its use."""

    export = EVIDENCE.only([*EVIDENCE.required, "feature_name"])

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        evidence_cols = {
            "first_used_at": "timestamp",
            "record_no": "bigint",
            "feature_name": "string",
        }
        columns = dict.fromkeys(FINDING_KEY, "string") | evidence_cols
        self.alerts = KeyedTable(spark, f"{folder}/alerts", FINDING_KEY, columns)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert into ``alerts``: inserts raise alerts, updates apply earlier evidence to them."""
        used_df = get_option_observations(batch_df).filter(has_strength(USED))
        first_use_df = first_per_key(
            used_df, FINDING_KEY, [asc_nulls_last("collected_at"), "record_no"]
        )
        sort_key = "struct({0}.first_used_at IS NULL, {0}.first_used_at, {0}.record_no)"
        is_earlier = f"{sort_key.format('new')} < {sort_key.format('old')}"
        alerts_df = first_use_df.withColumnRenamed("collected_at", "first_used_at")
        self.alerts.merge(batch_id, alerts_df, update_when=is_earlier)

    def result(self) -> DataFrame:
        return self.alerts.read()


def stream_evidence_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the evidence in ``data_dir`` as a stream and return the stored table."""
    job = EvidenceIngest(
        spark, resolve_output_dir(spark, output_dir, "evidence-ingest")
    )
    return job.backfill(read_from_folder(spark, data_dir, EVIDENCE))


def stream_daily_usage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the evidence in ``data_dir`` into daily counts for tracking audit progress."""
    job = DailyUsage(spark, resolve_output_dir(spark, output_dir, "daily-usage"))
    return job.backfill(read_from_folder(spark, data_dir, EVIDENCE))


def stream_first_use_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the evidence in ``data_dir`` and alert on each option's first use per database."""
    job = FirstUseAlerts(
        spark, resolve_output_dir(spark, output_dir, "first-use-alerts")
    )
    return job.backfill(read_from_folder(spark, data_dir, EVIDENCE))
