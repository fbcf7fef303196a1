"""Daily license demand, accounting for usage changes and VM migrations.

Usage and placement are modeled as date intervals and only expanded to one row per day in the last
step, since a host's demand changes only at interval boundaries. Every window runs over rows already
aggregated by day, so its partition size is bounded by the number of days.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    date_add,
    explode,
    expr,
    greatest,
    lead,
    lit,
    sequence,
)

from estate_audit.functions.dates import utc_day
from estate_audit.functions.strength import USED, has_strength
from estate_audit.functions.text import named
from estate_audit.operators.relational import latest_per_key, skew_aware_join
from estate_audit.reports.databases import database_cells, select_database_names
from estate_audit.reports.estate import Estate
from estate_audit.reports.evidence import FINDING_KEY, get_option_observations
from estate_audit.reports.hosts import PLACEMENT_KEY


def demand_timeline(estate: Estate, first_day: date, last_day: date) -> DataFrame:
    """Return end-of-day host counts and weighted cores per option and UTC day.

    A database uses an option if any record from its latest day of evidence for that option shows
    usage. It is attributed to the host where its VM was last seen. Undated records are ignored;
    records before ``first_day`` are included. ``peak_cores`` is the running maximum of demand
    since ``first_day``.
    """
    if last_day < first_day:
        raise ValueError(f"the last day {last_day} is before the first, {first_day}")
    start = lit(first_day)
    end = date_add(lit(last_day), 1)
    observations = get_option_observations(estate.evidence).withColumn(
        "day", utc_day("collected_at")
    )
    daily_usage = observations.groupBy(*FINDING_KEY, "day").agg(
        bool_or(has_strength(USED)).alias("used")
    )
    usage_intervals = _validity_intervals(daily_usage, FINDING_KEY, start, end).filter(
        "used"
    )
    vm_usage = database_cells(
        select_database_names(estate.installed), usage_intervals
    ).selectExpr(
        "device_name AS virtual_device",
        "option_key",
        "since AS used_since",
        "until AS used_until",
    )
    placements = estate.sightings.filter(named(*PLACEMENT_KEY)).withColumn(
        "day", utc_day("collected_at")
    )
    placement_intervals = _validity_intervals(
        latest_per_key(placements, ["virtual_device", "day"]),
        ["virtual_device"],
        start,
        end,
    )

    overlap_start = "greatest(since, used_since)"
    overlap_end = "least(until, used_until)"
    host_option_window = Window.partitionBy("physical_device", "option_key").orderBy(
        "day"
    )
    transitions = (
        skew_aware_join(
            vm_usage.distinct(), placement_intervals, ["virtual_device"], "inner"
        )
        .filter(f"{overlap_start} < {overlap_end}")
        .selectExpr(
            "physical_device",
            "option_key",
            f"stack(2, {overlap_start}, 1, {overlap_end}, -1) AS (day, step)",
        )
        .groupBy("physical_device", "option_key", "day")
        .agg(expr("sum(step) AS step"))
        .withColumn("users", F.sum("step").over(host_option_window))
        .withColumn("turn", expr("int(users > 0) - int(users - step > 0)"))
        .filter("turn <> 0")
    )
    # Use decimals so a host's weight cancels exactly in the running sum when its usage ends.
    weight = "CAST(total_number_of_cores * oracle_core_factor AS decimal(28, 10))"
    deltas = transitions.join(estate.hosts, "physical_device", "left").selectExpr(
        "option_key",
        "day",
        "turn AS hosts",
        f"if(turn > 0, {weight}, -{weight}) AS weighted_cores",
        f"if({weight} IS NULL, turn, 0) AS unsized_hosts",
    )
    days = explode(sequence(start, lit(last_day)))
    date_spine = (
        observations.select("option_key").distinct().select("*", days, *[lit(0)] * 3)
    )
    measures = deltas.columns[2:]
    running_window = Window.partitionBy("option_key").orderBy("day")
    return (
        deltas.filter(col("day") < end)
        .union(date_spine)
        .groupBy("option_key", "day")
        .agg(*[F.sum(name).alias(name) for name in measures])
        .withColumns({name: F.sum(name).over(running_window) for name in measures})
        .withColumn("weighted_cores", col("weighted_cores").cast("double"))
        .withColumn("peak_cores", F.max("weighted_cores").over(running_window))
    )


def _validity_intervals(
    daily_df: DataFrame, key_columns: Sequence[str], start: Column, end: Column
) -> DataFrame:
    """Add a ``[since, until)`` interval ending at the key's next row, clipped to the date range."""
    next_day = lead("day").over(Window.partitionBy(*key_columns).orderBy("day"))
    bounds = {"since": greatest("day", start), "until": coalesce(next_day, end)}
    return daily_df.filter(col("day") < end).withColumns(bounds).filter("since < until")
