"""Data quality checks on the inputs, and the findings that bad data drops from the roll-up."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    countDistinct,
    count_if,
    explode_outer,
    expr,
    greatest,
    isnull,
    lit,
    struct,
    timestamp_micros,
    when,
)

from estate_audit.functions.blobs import blob_format, is_blank, parse_blob
from estate_audit.functions.dates import SECONDS_PER_DAY, parse_date_prefix, utc_day
from estate_audit.functions.numbers import parse_truncated_int
from estate_audit.functions.strength import USED, priority_symbol, result_priority
from estate_audit.functions.text import PLACEHOLDER, is_white_space, named, strip
from estate_audit.operators.relational import skew_aware_join
from estate_audit.operators.sequences import running_max
from estate_audit.reports.databases import select_database_names
from estate_audit.reports.estate import Estate
from estate_audit.reports.evidence import (
    DATABASE_KEY,
    FINDING_KEY,
    with_keys_and_priority,
    with_database_key,
)
from estate_audit.reports.hosts import (
    REPAIRED_COLUMNS,
    deduplicate_hosts,
    repair_hardware,
)
from estate_audit.reports.usage import LEVELS, priority_to_symbol
from estate_audit.reports.vms import vm_inventory, normalize_vm_records
from estate_audit.schemas import VM_BLOB_FIELDS

DATE_COLUMNS = ("first_usage_date", "last_usage_date", "last_sample_date")
HARDWARE_ATTRIBUTES = (
    "manufacturer",
    "model",
    "cpu_model",
    "total_number_of_processors",
    "cores_per_cpu",
    "total_number_of_cores",
)


def with_rule_violations(evidence: DataFrame) -> DataFrame:
    """Add ``rules``: the validation failures that would make the roll-up skip or misread a row."""

    def is_populated(name: str) -> Column:
        return expr(f"{name} NOT IN ('', '{PLACEHOLDER}')")

    invalid_dates = [
        is_populated(name) & isnull(parse_date_prefix(name)) for name in DATE_COLUMNS
    ]
    rules = {
        "no_device": is_white_space("device_name"),
        "no_database": is_white_space("database_name"),
        "no_option": is_white_space("option_name"),
        "unknown_result": is_populated("result") & (result_priority() == 0),
        "bad_count": expr(
            "detected_usages < 0 OR total_samples < 0 OR detected_usages > total_samples"
        ),
        "bad_date": greatest(*invalid_dates),
    }
    violations = [when(condition, rule) for rule, condition in rules.items()]
    return evidence.withColumn("rules", array_compact(array(*violations)))


def result_value_variants(evidence: DataFrame) -> DataFrame:
    """Count records per raw ``result`` value, with its symbol before and after trimming."""
    counts = evidence.groupBy("result").agg(countDistinct("record_no").alias("records"))
    return counts.withColumn("stripped", strip("result")).select(
        "result",
        priority_symbol(result_priority("result")).alias("symbol"),
        priority_symbol(result_priority("stripped")).alias("symbol_if_stripped"),
        "records",
    )


def vm_field_sources(vm_records: DataFrame) -> DataFrame:
    """Count records by the source of their value for each recoverable VM field."""
    exported = vm_records.withColumn("exported", struct(*VM_BLOB_FIELDS))
    normalized = normalize_vm_records(exported).withColumn(
        "sized", struct(*VM_BLOB_FIELDS)
    )
    source_cols = [
        when(is_blank(name, data_type), "nowhere")
        .when(~is_blank(f"exported.{name}", data_type), "column")
        .when(~is_blank(f"sized.{name}", data_type), "other_size")
        .otherwise("blob")
        .alias(name)
        for name, data_type in VM_BLOB_FIELDS.items()
    ]
    return (
        vm_inventory(normalized)
        .select(source_cols)
        .unpivot([], list(VM_BLOB_FIELDS), "field", "source")
        .groupBy("field", "source")
        .agg(expr("count(*) AS records"))
    )


def parsed_blobs(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Union the sources and parse each record's ``raw_data`` into ``blob`` and ``format``."""
    tagged_dfs = (
        df.select(lit(name).alias("source"), "record_no", "raw_data")
        for name, df in sources.items()
    )
    blobs = reduce(DataFrame.unionByName, tagged_dfs).withColumn(
        "blob", parse_blob("raw_data")
    )
    return blobs.withColumn("format", blob_format("raw_data", "blob")).drop("raw_data")


def blob_entries(blobs: DataFrame) -> DataFrame:
    """Explode each parsed blob into one row per top-level entry."""
    # An outer explode keeps Spark from inferring a filter that would parse every blob again.
    entries = blobs.select("*", explode_outer("blob").alias("entry_key", "value"))
    return entries.filter("entry_key IS NOT NULL").select(
        "source",
        "record_no",
        "entry_key",
        "format",
        "value",
        parse_truncated_int("value").alias("whole"),
    )


def blob_formats(blobs: DataFrame) -> DataFrame:
    """Count records and entries by source and blob format."""
    return blobs.groupBy("source", "format").agg(
        expr("count(*) AS records"), expr("sum(nvl2(blob, size(blob), 0)) AS entries")
    )


def host_spec_conflicts(host_records: DataFrame, declarations: DataFrame) -> DataFrame:
    """Find attributes with conflicting values across a host's duplicate records in one source."""

    def unpivot_attributes(
        df: DataFrame, source: str, host_col: str, attributes: Sequence[str]
    ) -> DataFrame:
        stack_args = ", ".join(
            f"'{name}', CAST({name} AS string)" for name in attributes
        )
        return df.filter(named(host_col)).selectExpr(
            f"'{source}' AS source",
            f"{host_col} AS physical_device",
            "record_no",
            f"stack({len(attributes)}, {stack_args}) AS (attribute, value)",
        )

    exported = unpivot_attributes(
        host_records,
        "physical_hosts",
        "device_name",
        (*HARDWARE_ATTRIBUTES, "cluster_name"),
    )
    declared = unpivot_attributes(
        declarations, "host_declarations", "physical_device", HARDWARE_ATTRIBUTES
    )
    group_cols = ("source", "physical_device", "attribute")
    return (
        exported.unionByName(declared)
        .groupBy(*group_cols, "value")
        .agg(expr("min(record_no) AS record_no"))
        .groupBy(*group_cols)
        .agg(
            expr("count(value) AS distinct_values"),
            expr("min_by(value, record_no) AS kept_value"),
        )
        .filter("distinct_values > 1")
    )


def host_spec_overrides(host_records: DataFrame) -> DataFrame:
    """List the exported values that a host's blob overrides, with the values used in reports."""
    exported = deduplicate_hosts(host_records).withColumn(
        "exported", struct(*REPAIRED_COLUMNS)
    )
    stack_args = ", ".join(
        f"'{c}', string(exported.{c}), string({c})" for c in REPAIRED_COLUMNS
    )
    comparison = repair_hardware(exported).selectExpr(
        "physical_device",
        f"stack({len(REPAIRED_COLUMNS)}, {stack_args}) AS (attribute, exported_value, repaired_value)",
    )
    return comparison.filter("NOT exported_value <=> repaired_value")


def coverage_gaps(evidence: DataFrame, installed: DataFrame) -> DataFrame:
    """Find databases that appear only in the evidence or only in the inventory."""
    observed = with_keys_and_priority(evidence)
    inventory = with_database_key(installed)

    def anti_join(left: DataFrame, right: DataFrame) -> DataFrame:
        right_keys = right.select(*DATABASE_KEY).distinct()
        return skew_aware_join(
            left, right_keys, DATABASE_KEY, "left_anti", match_nulls=True
        )

    used_option_sql = f"if(priority = {USED.priority}, nullif(option_key, ''), NULL)"
    not_installed = anti_join(observed, inventory).selectExpr(
        *DATABASE_KEY,
        "'not_installed' AS gap",
        "record_no",
        f"{used_option_sql} AS used_option",
    )
    no_evidence = anti_join(inventory, observed).selectExpr(
        *DATABASE_KEY, "'no_evidence' AS gap", "record_no"
    )
    return (
        not_installed.unionByName(no_evidence, allowMissingColumns=True)
        .groupBy(*DATABASE_KEY, "gap")
        .agg(
            expr("count(DISTINCT record_no) AS records"),
            expr("count(DISTINCT used_option) AS used_options"),
        )
    )


def rollup_dropped_findings(estate: Estate) -> DataFrame:
    """Return findings that do not roll up to a cluster, with the ``last_level`` each reaches."""
    levels_sql = f"array('evidence', {', '.join(map(repr, LEVELS))})"
    vm_levels = estate.reach.groupBy(expr("virtual_device AS device_name")).agg(
        expr(f"max(array_position({levels_sql}, level) - 1) AS height")
    )
    database_levels = (
        skew_aware_join(
            select_database_names(estate.installed), vm_levels, ["device_name"]
        )
        .groupBy(*DATABASE_KEY)
        .agg(expr("max(coalesce(height, 1)) AS height"))
    )
    finding_levels = skew_aware_join(
        estate.findings, database_levels, DATABASE_KEY, match_nulls=True
    )
    last_level_sql = f"{levels_sql}[int(coalesce(height, 0))] AS last_level"
    findings = finding_levels.selectExpr(*FINDING_KEY, "priority", last_level_sql)
    return priority_to_symbol(findings.filter("last_level <> 'cluster'"))


def arrival_delays(
    evidence: DataFrame, late_after_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Summarize how far records lag the running maximum event time, per collection day."""
    arrivals = evidence.filter("collected_at IS NOT NULL").selectExpr(
        "record_no", "unix_micros(collected_at) AS micros"
    )
    return (
        running_max(arrivals, "record_no", "micros", "newest")
        .withColumn("delay", expr("(newest - micros) DIV 1000000"))
        .groupBy(utc_day(timestamp_micros("micros")).alias("day"))
        .agg(
            expr("count(*) AS records"),
            count_if(col("delay") > late_after_seconds).alias("late_records"),
            expr("max(delay) AS max_delay_seconds"),
        )
    )
