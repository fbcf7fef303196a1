"""Jobs that incrementally load a stored table in batches.

Each job splits the records in a directory into batches. A rerun with the same ``output_dir`` skips
batches that are already merged, even if the input has changed. To merge new batches as they arrive,
call the functions in ``incremental`` with increasing batch IDs.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from estate_audit.functions.dates import format_month, utc_midnight, utc_month
from estate_audit.incremental.findings import (
    delivery_log,
    findings_table,
    merge_delivery,
)
from estate_audit.incremental.inventory import inventory_table, merge_scans
from estate_audit.incremental.rollup import ROLLUP_FIELDS, IncrementalRollup
from estate_audit.operators.relational import compute_range_bucket
from estate_audit.reports.estate import Estate
from estate_audit.reports.evidence import DATABASE_KEY, get_option_observations
from estate_audit.reports.usage import strongest
from estate_audit.schemas import DATABASES, EVIDENCE, VMS, Export
from estate_audit.session import run_concurrently
from estate_audit.sources.exports import read_from_folder
from estate_audit.storage.files import (
    materialize,
    materialize_partitions,
    resolve_output_dir,
)

QUARTER_STARTS = (date(2025, 4, 1), date(2025, 7, 1), date(2025, 10, 1))
# Batch ID for evidence without a timestamp. Sorts after every monthly batch ID.
UNDATED_BATCH_ID = 999_999_999


def audit_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[date] = QUARTER_STARTS,
) -> DataFrame:
    """Build the rollup incrementally and return each cell with the batch that set its symbol.

    Each cutoff ends a batch. The last batch holds the remaining rows, including undated ones.
    """
    estate = Estate.in_folder(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir, "incremental-rollup")
    period = coalesce(
        *[
            when(col("collected_at") < utc_midnight(cutoff), i)
            for i, cutoff in enumerate(cutoffs, 1)
        ],
        lit(len(cutoffs) + 1),
    )

    def split_into_batches(export: Export) -> dict[int, DataFrame]:
        required_fields = export.only(ROLLUP_FIELDS).fields
        records_df = estate.exports.read(export).select(
            *required_fields, period.alias("period")
        )
        return defaultdict(
            lambda: records_df.limit(0), materialize_partitions(records_df, "period")
        )

    host_clusters_df, *batched_inputs = run_concurrently(
        spark,
        lambda: materialize(estate.host_clusters, "host-clusters"),
        *[partial(split_into_batches, export) for export in (EVIDENCE, DATABASES, VMS)],
    )
    rollup = IncrementalRollup(output_path, host_clusters_df)
    for batch_id in range(1, len(cutoffs) + 2):
        rollup.apply(batch_id, *(batches[batch_id] for batches in batched_inputs))
    return rollup.cells()


def best_evidence_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the highest-priority findings month by month and return the change log."""
    observations_df = get_option_observations(
        read_from_folder(spark, data_dir, EVIDENCE)
    ).withColumn("month", coalesce(utc_month("collected_at"), lit(UNDATED_BATCH_ID)))
    table = findings_table(
        spark, f"{resolve_output_dir(spark, output_dir, 'findings')}/findings"
    )
    for month, findings_df in materialize_partitions(
        strongest(observations_df, ["month", *DATABASE_KEY]), "month"
    ):
        merge_delivery(table, month, findings_df)
    batch_label = when(col("batch") == UNDATED_BATCH_ID, "undated").otherwise(
        format_month("batch")
    )
    return delivery_log(table).withColumn("batch", batch_label)


def database_inventory_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert scans into the database inventory. Older records never overwrite newer ones."""
    installed_df = read_from_folder(spark, data_dir, DATABASES)
    output_path = resolve_output_dir(spark, output_dir, "database-inventory")
    table = inventory_table(spark, f"{output_path}/databases")
    batched_df = installed_df.withColumn(
        "batch", compute_range_bucket(installed_df, "record_no", batches)
    )
    for batch_id, scans_df in materialize_partitions(
        batched_df, "batch", f"{output_path}/deliveries"
    ):
        merge_scans(table, batch_id, scans_df)
    return table.read()
