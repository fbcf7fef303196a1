"""Process customer uploads: a table of raw files in which each ``upload_id`` is one estate."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    array_union,
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    map_keys,
    when,
)

from estate_audit.functions.json_text import json_objects
from estate_audit.functions.text import is_white_space
from estate_audit.operators.relational import skew_aware_join
from estate_audit.schemas import (
    AUDIT_EXPORTS,
    CLUSTERS,
    DATABASES,
    DECLARATIONS,
    DEVICES,
    EVIDENCE,
    HOSTS,
    VMS,
    Export,
)
from estate_audit.sources.exports import NO_SOURCE
from estate_audit.sources.records import (
    file_name,
    parse_file_records,
    parse_csv,
    text_format,
)

FILE_KEY = ("upload_id", "file_name")
# Stored tables keep each upload in one partition, since uploads change one at a time.
UPLOAD_PARTITION_EXPR = "xxhash64(upload_id)"
JSON_EXPORTS = tuple(
    export for export in AUDIT_EXPORTS if text_format(export) == "json"
)


def is_export_file(*exports: Export) -> Column:
    return expr(
        f"file_name IN ({', '.join(repr(file_name(export)) for export in exports)})"
    )


def file_status(is_well_formed: Column) -> Column:
    """Classify a file as 'ignored' (unknown file name), 'empty', 'malformed' or 'ok'."""
    return (
        when(~is_export_file(*AUDIT_EXPORTS), "ignored")
        .when(is_white_space("content"), "empty")
        .when(is_well_formed, "ok")
        .otherwise("malformed")
    )


def inspect_files(files_df: DataFrame) -> DataFrame:
    """Add each file's ``status`` and, if that is 'ok', its ``record_count``."""
    declarations = parse_csv(DECLARATIONS.only(DECLARATIONS.required))
    record_count = when(is_export_file(DECLARATIONS), array_size(declarations)).when(
        is_export_file(*JSON_EXPORTS), array_size(json_objects("content", "struct<>"))
    )
    with_counts_df = files_df.withColumn("record_count", record_count.cast("bigint"))
    return with_counts_df.withColumn("status", file_status(isnotnull("record_count")))


def get_current_file_ids(files_df: DataFrame) -> DataFrame:
    """Return the latest ``file_id`` for each upload and file name."""
    return (
        files_df.groupBy(*FILE_KEY)
        .agg(F.max("file_id").alias("file_id"))
        .select("file_id")
    )


def mark_current(files_df: DataFrame) -> DataFrame:
    """Add ``is_current``, which flags the latest file for each upload and file name."""
    current_ids_df = get_current_file_ids(files_df).withColumn("is_current", lit(True))
    return files_df.join(current_ids_df, "file_id", "left").fillna(
        {"is_current": False}
    )


def select_sources(inspected_df: DataFrame) -> DataFrame:
    """Select each upload's sources from its current files; ``reason`` says why it can't run."""
    statuses_df = inspected_df.groupBy("upload_id").agg(
        *[
            expr(
                f"max_by(status, if(file_name = '{file_name(e)}', file_id, NULL)) AS {e.name}"
            )
            for e in AUDIT_EXPORTS
        ]
    )

    def build_fallback_expr(*candidates: tuple[Export, str]) -> str:
        branches = (
            f"WHEN {e.name} {condition} THEN '{e.name}'" for e, condition in candidates
        )
        return f"CASE {' '.join(branches)} ELSE '{NO_SOURCE}' END"

    exists, is_ok = "IS NOT NULL", "= 'ok'"
    sources_df = statuses_df.selectExpr(
        "*",
        f"{build_fallback_expr((VMS, exists), (DEVICES, exists))} AS vm_source",
        f"{build_fallback_expr((HOSTS, is_ok), (DECLARATIONS, exists))} AS host_source",
        f"{build_fallback_expr((CLUSTERS, is_ok))} AS cluster_source",
    )
    required_when = {
        EVIDENCE.name: "true",
        DATABASES.name: "true",
        VMS.name: f"vm_source <> '{DEVICES.name}'",
        DEVICES.name: f"vm_source = '{DEVICES.name}'",
        DECLARATIONS.name: f"host_source = '{DECLARATIONS.name}'",
    }
    error_exprs = ", ".join(
        f"if({is_required}, '{name} is ' || nullif(coalesce({name}, 'missing'), 'ok'), NULL)"
        for name, is_required in required_when.items()
    )
    reason = expr(f"nullif(concat_ws('; ', {error_exprs}), '')")
    return sources_df.withColumn("reason", reason).selectExpr(
        "upload_id",
        "vm_source",
        "host_source",
        "cluster_source",
        "reason IS NULL AS runnable",
        "reason",
    )


def filter_selected_source_files(
    files_df: DataFrame, sources_df: DataFrame
) -> DataFrame:
    """Return the files of runnable uploads whose names match a selected source."""
    source_exprs = (
        f"'{EVIDENCE.name}', '{DATABASES.name}', vm_source, host_source, cluster_source"
    )
    return (
        skew_aware_join(files_df, sources_df.filter("runnable"), ["upload_id"], "inner")
        .filter(is_export_file(*AUDIT_EXPORTS))
        .filter(f"substring_index(file_name, '.', 1) IN ({source_exprs})")
    )


def get_vm_file_ids(files_df: DataFrame) -> DataFrame:
    """Return each upload's current VM ``file_id``, falling back to the general device export."""
    return (
        files_df.filter(is_export_file(VMS, DEVICES))
        .groupBy("upload_id")
        .agg(
            coalesce(F.max(when(is_export_file(VMS), col("file_id"))), F.max("file_id"))
        )
        .toDF("upload_id", "file_id")
        .select("file_id")
    )


def join_files(files_df: DataFrame, file_ids_df: DataFrame) -> DataFrame:
    """Join on ``file_id`` with a fixed partition count so AQE doesn't coalesce before parsing."""
    num_partitions = int(files_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files_df.repartition(num_partitions, "file_id").join(file_ids_df, "file_id")


def parse_uploaded_records(
    files_df: DataFrame, export: Export, file_ids_df: DataFrame | None = None
) -> DataFrame:
    """Parse an export's current files, or those in ``file_ids_df``, into per-upload records."""
    export_files_df = files_df.filter(is_export_file(export))
    selected_ids_df = (
        get_current_file_ids(export_files_df) if file_ids_df is None else file_ids_df
    )
    contents_df = export_files_df.select("file_id", "upload_id", "content")
    return parse_file_records(
        join_files(contents_df, selected_ids_df), export, ["upload_id"]
    )


def detect_schema_drift(files_df: DataFrame) -> DataFrame:
    """Return the missing and unexpected fields of each well-formed JSON file."""

    def build_fields_expr(get_fields: Callable[[Export], Iterable[str]]) -> Column:
        branches = (
            f"WHEN '{file_name(export)}' THEN array({', '.join(map(repr, get_fields(export)))})"
            for export in JSON_EXPORTS
        )
        return expr(f"CASE file_name {' '.join(branches)} END")

    expected_fields = build_fields_expr(lambda export: export.fields)
    required_fields = build_fields_expr(lambda export: export.required)
    file_columns = ("file_id", "upload_id", "file_name")

    # Most records in a file have the same fields, so pre-aggregate by field list.
    field_lists_df = (
        files_df.filter(is_export_file(*JSON_EXPORTS))
        .select(
            *file_columns,
            explode(json_objects("content", "map<string, string>")).alias("record"),
        )
        .groupBy(*file_columns, map_keys("record").alias("fields"))
        .count()
    )
    field_counts_df = (
        field_lists_df.withColumn(
            "field", explode(array_union("fields", expected_fields))
        )
        .groupBy(*file_columns, "field")
        .agg(expr("sum(if(array_contains(fields, field), count, 0)) AS records"))
    )
    is_missing = col("records") == 0
    return field_counts_df.filter(
        is_missing | ~array_contains(expected_fields, col("field"))
    ).select(
        *file_columns,
        "field",
        when(is_missing, "missing").otherwise("extra").alias("drift"),
        array_contains(required_fields, col("field")).alias("required"),
        "records",
    )
