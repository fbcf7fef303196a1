"""Jobs that train models on one part of the estate to predict values for another."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from estate_audit.models import host_cores, segments, unscanned_risk, verify_results
from estate_audit.reports.estate import Estate
from estate_audit.storage.tables import write_output_table

log = logging.getLogger(__name__)

LAST_QUARTER_START = date(2025, 10, 1)


def verify_result_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_before: date = LAST_QUARTER_START,
) -> DataFrame:
    """Predict each observation's final result to prioritize the review of 'verify' results.

    Accuracy on the holdout set is logged and written to an evaluation table.
    """
    evidence_df = Estate.in_folder(spark, data_dir).evidence
    classification = verify_results.classify_results(evidence_df, train_before)
    evaluation_df = write_output_table(
        classification.evaluation, output_dir, "verify_result_evaluation"
    )
    log.info(
        "%d test records: accuracy %s, commonest label's share %s",
        *evaluation_df.first(),
    )
    return classification.predictions


def host_core_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use similar hosts to impute core counts that are still missing or invalid after repair."""
    return host_cores.estimate_cores(Estate.in_folder(spark, data_dir).host_specs)


def database_usage_segments(
    spark: SparkSession, data_dir: str, segment_count: int = 6, seed: int = 0
) -> DataFrame:
    """Segment databases by option usage so that licensing can be planned per segment."""
    return segments.segment_databases_by_usage(
        Estate.in_folder(spark, data_dir).evidence, segment_count, seed
    )


def unscanned_database_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict option usage for unscanned databases to prioritize future scans."""
    estate = Estate.in_folder(spark, data_dir)
    return unscanned_risk.estimate_usage_risk(estate.installed, estate.evidence)
