"""Jobs that analyze VM migrations between hosts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estate_audit.analysis import mobility
from estate_audit.functions.strength import USED
from estate_audit.reports.estate import Estate
from estate_audit.storage.tables import write_output_table


def vm_placement_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Collapse VM observations into host placement intervals and write the history table."""
    history_df = mobility.placement_history(Estate.in_folder(spark, data_dir).sightings)
    return write_output_table(history_df, output_dir, "vm_placement_history")


def host_usage_as_placed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each observation only to the host its VM was running on at the time."""
    estate = Estate.in_folder(spark, data_dir)
    return mobility.usage_by_historical_placement(estate.evidence, estate.sightings)


def host_mobility_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hosts that VMs can migrate between, the maximum scope an auditor could claim."""
    estate = Estate.in_folder(spark, data_dir)
    return mobility.mobility_domains(estate.host_specs, estate.sightings)


def option_exposure_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hops along observed migration paths from each host to one that uses an option."""
    return mobility.exposure_hops(Estate.in_folder(spark, data_dir, at_least=USED))
