"""Column layout of published reports: fixed columns first, then one symbol column per option.

Option columns store their option key in column metadata, so a saved report can be unpivoted back
into usage cells without inferring which columns are options.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    expr,
    get,
    lit,
    posexplode,
    transform,
    try_element_at,
    when,
    zip_with,
)

from estate_audit.functions.columns import text_array
from estate_audit.functions.strength import symbol_priority
from estate_audit.operators.relational import quote_identifier, rename_with_metadata
from estate_audit.reports.packing import UsageBitPacker
from estate_audit.reports.usage import Scope
from estate_audit.schemas import EVIDENCE, UNKNOWN_FIELDS

# Default leading columns of each report, in output order.
LEADING_COLUMNS = {
    "evidence": tuple(EVIDENCE.fields),
    "databases": (
        "device_name",
        "dbid",
        "database_name",
        "product_edition",
        "product_version",
        "full_version",
        "instance_status",
        "goldengate_enabled",
        "source",
        "rac_hosts",
        "rac_instances",
        "rac_members_count",
    ),
    "vms": (
        "physical_device",
        "virtual_device",
        "virtualization_type",
        "model",
        "capped",
        "device_model",
        "device_manufacturer",
        "lscpu_hypervisor",
        "hyper_threading",
        "operating_system_type",
        "operating_system_release",
        "cpu_model",
        "cpu_speed",
        "lscpu_cores_per_socket",
        "lscpu_threads_per_core",
        "lscpu_total_threads",
        "number_of_virtual_processors",
        "oracle_core_factor",
    ),
    "hosts": (
        "cluster_name",
        "physical_device",
        "number_of_vms",
        "operating_system_type",
        "esx_version",
        "manufacturer",
        "model",
        "cpu_model",
        "total_number_of_processors",
        "cores_per_cpu",
        "total_number_of_cores",
        "oracle_core_factor",
    ),
    "clusters": (
        "visdk_server",
        "cluster_name",
        "instance_uuid",
        "number_of_hosts",
        "admission_control_enabled",
        "num_vmotions",
        "ha_enabled",
        "drs_enabled",
        "overall_status",
        "total_number_of_processors",
        "total_number_of_cores",
    ),
}
FIXED_COLUMNS = {**LEADING_COLUMNS, "hosts": (*LEADING_COLUMNS["hosts"], "data_source")}
REPORTS = tuple(LEADING_COLUMNS)

# Maps each report with option columns to its (level, entity column).
OPTION_REPORTS = {
    "databases": ("database", "device_name"),
    "vms": ("vm", "virtual_device"),
    "hosts": ("host", "physical_device"),
    "clusters": ("cluster", "cluster_name"),
}

OPTION_PREFIX = "option:"
_OPTION_TAG = "option_key"
EXTRA_PREFIX = "extra:"
_EXTRA_TAG = "extra_field"


@dataclass(frozen=True)
class Layout:
    """Defines the column order of every report for a given list of options.

    ``leading`` overrides the leading columns per report. All other columns, including options,
    follow in code point order. ``reserved`` lists site-specific column names. Option column names
    must not collide with these or with the fixed columns.
    """

    options: Sequence[str]
    leading: Mapping[str, Sequence[str]] = field(default_factory=dict)
    scope: Scope = ()
    reserved: Iterable[str] = ()

    def __post_init__(self) -> None:
        if unknown_reports := set(self.leading) - set(REPORTS):
            raise ValueError(f"unknown reports: {', '.join(sorted(unknown_reports))}")

    @cached_property
    def option_columns(self) -> dict[str, str]:
        """Mapping from option column name to option key, shared by all reports."""
        fixed_cols = [
            name
            for report_name in OPTION_REPORTS
            for name in FIXED_COLUMNS[report_name]
        ]
        return name_option_columns(
            self.options, [*fixed_cols, *self.scope, *self.reserved]
        )

    def columns(
        self, report_name: str, fixed_cols: Iterable[str] | None = None
    ) -> list[str]:
        """Return a report's ordered column names. ``fixed_cols`` are its non-option columns."""
        available_cols = set(
            FIXED_COLUMNS[report_name] if fixed_cols is None else fixed_cols
        ) - set(self.scope)
        leading_cols = list(self.leading.get(report_name, LEADING_COLUMNS[report_name]))
        if report_name in OPTION_REPORTS:
            available_cols.update(self.option_columns)
        if missing_cols := set(leading_cols) - available_cols:
            raise ValueError(
                f"the {report_name} report has no column {', '.join(sorted(missing_cols))}"
            )
        return [
            *self.scope,
            *leading_cols,
            *sorted(available_cols.difference(leading_cols)),
        ]

    def apply(
        self, report_name: str, df: DataFrame, extra_fields: Sequence[str] = ()
    ) -> DataFrame:
        """Order a report's columns and expand its bit-packed usage into option columns.

        Each of ``extra_fields`` is extracted from the unknown fields and appended as a column.
        """
        packer = UsageBitPacker(self.options)
        column_order = self.columns(
            report_name, set(df.columns) - {*packer.columns, UNKNOWN_FIELDS}
        )
        option_cols = self.option_columns if report_name in OPTION_REPORTS else {}
        return to_wide_format(
            df,
            column_order,
            packer,
            option_cols,
            name_extra_columns(extra_fields, column_order),
        )


def name_option_columns(
    options: Sequence[str], fixed_cols: Iterable[str]
) -> dict[str, str]:
    """Map column names to option keys, prefixing names that collide with a fixed column."""
    reserved_names = {name.lower() for name in fixed_cols}
    option_cols = {option: option for option in options if option not in reserved_names}
    for option in sorted(reserved_names.intersection(options)):
        name = OPTION_PREFIX + option
        while name in option_cols or name in options:
            name = OPTION_PREFIX + name
        option_cols[name] = option
    return option_cols


def name_extra_columns(
    fields: Sequence[str], existing_cols: Iterable[str]
) -> dict[str, str]:
    """Map column names to extra fields, prefixing empty names and case-insensitive duplicates."""
    used_names = {"", *(name.upper().lower() for name in existing_cols)}
    extra_cols = {}
    for extra in fields:
        name = extra
        while name.upper().lower() in used_names:
            name = EXTRA_PREFIX + name
        used_names.add(name.upper().lower())
        extra_cols[name] = extra
    return extra_cols


def to_wide_format(
    df: DataFrame,
    column_order: Sequence[str],
    packer: UsageBitPacker,
    option_cols: Mapping[str, str],
    extra_cols: Mapping[str, str] | None = None,
) -> DataFrame:
    """Select ``column_order`` and any extra columns, unpacking usage into the option columns."""
    option_indexes = {option: index for index, option in enumerate(packer.options)}
    select_exprs = {name: quote_identifier(name) for name in column_order}
    metadata: dict[str, dict] = {name: {} for name in column_order}
    if option_cols:
        # Unpacking column by column would generate a method too long for the JVM to compile.
        df = df.withColumn("_symbols", packer.symbols())
    for name, option in option_cols.items():
        select_exprs[name], metadata[name] = f"_symbols[{option_indexes[option]}]", {
            _OPTION_TAG: option
        }
    if extra_cols:
        df = df.withColumn(
            "_extras", transform(text_array(*extra_cols.values()), _last_value)
        )
        for index, (name, extra) in enumerate(extra_cols.items()):
            select_exprs[name], metadata[name] = f"_extras[{index}]", {
                _EXTRA_TAG: extra
            }
    return rename_with_metadata(df.selectExpr(*select_exprs.values()), metadata)


def unpivot_extra_columns(report_df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Unpivot non-null extra values into ``field`` and ``value``, keeping ``id_cols``."""
    extra_cols = {
        f.name: f.metadata[_EXTRA_TAG]
        for f in report_df.schema
        if _EXTRA_TAG in f.metadata
    }
    aliases = {name: f"_extra_{index}" for index, name in enumerate(extra_cols)}
    aliased_df = report_df.toDF(
        *[aliases.get(name, name) for name in report_df.columns]
    )
    exploded_df = aliased_df.select(
        *id_cols, posexplode(_to_string_array(aliases.values()))
    ).filter("col IS NOT NULL")
    extra = get(text_array(*extra_cols.values()), "pos")
    return exploded_df.select(*id_cols, extra, "col").toDF(*id_cols, "field", "value")


def get_option_columns(report_df: DataFrame) -> dict[str, str]:
    """Map a wide report's option columns to their option keys, in code point order of the keys."""
    option_cols = {
        f.name: f.metadata[_OPTION_TAG]
        for f in report_df.schema
        if _OPTION_TAG in f.metadata
    }
    return dict(sorted(option_cols.items(), key=lambda item: item[1]))


def pack_option_columns(
    report_df: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Bit-pack a wide report's option columns, keeping ``passthrough_cols``."""
    aliased_df, symbol_cols = _alias_option_columns(report_df)
    packer = UsageBitPacker(list(symbol_cols.values()))
    return aliased_df.selectExpr(
        *passthrough_cols, *packer.pack_symbols(list(symbol_cols))
    )


def unpivot_option_columns(report_df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Unpivot option columns into ``option_key`` and ``symbol``, including blank symbols."""
    aliased_df, symbol_cols = _alias_option_columns(report_df)
    exploded_df = aliased_df.select(*id_cols, posexplode(_to_string_array(symbol_cols)))
    option_key = get(text_array(*symbol_cols.values()), "pos")
    return exploded_df.select(*id_cols, option_key, "col").toDF(
        *id_cols, "option_key", "symbol"
    )


def unpivot_non_blank_options(
    report_df: DataFrame, id_cols: Sequence[str]
) -> DataFrame:
    """Unpivot option columns into ``option_key`` and ``priority``, dropping blank symbols."""
    non_blank_df = unpivot_option_columns(report_df, id_cols).filter("symbol <> ''")
    return non_blank_df.withColumn("priority", symbol_priority()).drop("symbol")


def count_symbols(report_df: DataFrame) -> DataFrame:
    """Count the non-blank option values in each row of a wide report, as ``symbols``."""
    aliased_df, symbol_cols = _alias_option_columns(report_df)
    return aliased_df.selectExpr(f"length(concat({', '.join(symbol_cols)})) AS symbols")


def concat_option_columns(report_df: DataFrame) -> DataFrame:
    """Concatenate a wide report's option columns into ``options``, such as ``a=+;b=~``."""
    aliased_df, symbol_cols = _alias_option_columns(report_df)
    pairs = zip_with(
        text_array(*symbol_cols.values()),
        _to_string_array(symbol_cols),
        lambda option, symbol: when(symbol != "", concat_ws("=", option, symbol)),
    )
    return aliased_df.withColumn("options", concat_ws(";", pairs)).drop(*symbol_cols)


def _last_value(extra: Column) -> Column:
    entries = F.filter(UNKNOWN_FIELDS, lambda entry: entry["key"] == extra)
    return try_element_at(entries, lit(-1))["value"]


def _to_string_array(columns: Iterable[str]) -> Column:
    return expr(f"CAST(array({', '.join(columns)}) AS array<string>)")


def _alias_option_columns(report_df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Alias option columns by index to keep their data-derived names out of SQL strings."""
    option_cols = get_option_columns(report_df)
    aliases = {name: f"_symbol_{index}" for index, name in enumerate(option_cols)}
    aliased_df = report_df.toDF(
        *[aliases.get(name, name) for name in report_df.columns]
    )
    return aliased_df, {aliases[name]: option for name, option in option_cols.items()}
