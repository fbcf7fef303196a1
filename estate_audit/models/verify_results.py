"""Classification of 'verify' observations with a model trained on resolved records."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    datediff,
    expr,
    floor,
    get,
    lit,
    log2,
    lower,
    when,
)

from estate_audit.functions.dates import parse_date_prefix, utc_midnight
from estate_audit.functions.strength import (
    CLONED,
    HISTORICAL,
    USED,
    VERIFY,
    result_priority,
)
from estate_audit.operators.relational import skew_aware_join
from estate_audit.storage.files import materialize

CLASSES = [strength.result for strength in (USED, HISTORICAL, CLONED)]
FEATURES = ["in_use", "usages", "samples", "days_idle", "days_in_use"]
UNKNOWN = -1


@dataclass(frozen=True)
class Classification:
    """Per-record predictions and one row of evaluation metrics for the held-out test set."""

    predictions: DataFrame
    evaluation: DataFrame


def classify_results(evidence: DataFrame, train_before: date) -> Classification:
    """Fit a decision tree on resolved records before the cutoff, and score all with a result.

    Features are coarsely binned, so the number of distinct feature combinations (profiles) stays
    bounded at any data volume. Training and scoring run on profiles, weighted by record count.
    """
    records = materialize(_extract_features(evidence, train_before), "verify-records")
    profiles = materialize(
        records.groupBy("role", "label", *FEATURES).count(), "verify-profiles"
    )

    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    tree = DecisionTreeClassifier(
        labelCol="class",
        weightCol="count",
        maxDepth=6,
        maxBins=256,
        minWeightFractionPerNode=0.001,
    )
    model = tree.fit(assembler.transform(_training_profiles(profiles)))
    scored = model.transform(
        assembler.transform(profiles.select(FEATURES).distinct())
    ).select(
        *FEATURES,
        get(lit(CLASSES), col("prediction").cast("int")).alias("predicted"),
        array_max(vector_to_array(col("probability"))).alias("confidence"),
    )
    predictions = skew_aware_join(records, scored, FEATURES).drop(*FEATURES)
    return Classification(predictions, _evaluate(profiles.join(scored, FEATURES)))


def _extract_features(evidence: DataFrame, train_before: date) -> DataFrame:
    def to_log_bin(value: Column, bins_per_doubling: int) -> Column:
        return when(value >= 0, floor(log2(value + 1.0) * bins_per_doubling))

    first_used = parse_date_prefix("first_usage_date")
    last_used = parse_date_prefix("last_usage_date")
    last_sampled = parse_date_prefix("last_sample_date")
    features = [
        expr("CASE lower(currently_used) WHEN 'true' THEN 1 WHEN 'false' THEN 0 END"),
        to_log_bin(col("detected_usages"), 1),
        to_log_bin(col("total_samples"), 4),
        to_log_bin(datediff(last_sampled, last_used), 1),
        to_log_bin(datediff(last_used, first_used), 1),
    ]
    label = lower("result")
    split = (
        when(label == VERIFY.result, "review")
        .when(col("collected_at") < utc_midnight(train_before), "train")
        .otherwise("test")
    )
    labeled = evidence.filter(result_priority() > 0).select(
        "record_no", label, split, *features
    )
    return (
        labeled.toDF("record_no", "label", "role", *FEATURES)
        .fillna(UNKNOWN, FEATURES)
        .distinct()
    )


def _training_profiles(profiles: DataFrame) -> DataFrame:
    """Return training profiles, plus one all-unknown row per class as a prior for scarce data."""
    prior = profiles.sparkSession.range(len(CLASSES), numPartitions=1).selectExpr(
        "id AS class", "1 AS count", *[f"{UNKNOWN} AS {name}" for name in FEATURES]
    )
    class_id = (array_position(lit(CLASSES), col("label")) - 1).alias("class")
    return (
        profiles.filter("role = 'train'")
        .select(class_id, "count", *FEATURES)
        .unionByName(prior)
    )


def _evaluate(scored_profiles: DataFrame) -> DataFrame:
    label_counts = (
        scored_profiles.filter("role = 'test'")
        .groupBy("label")
        .agg(
            expr("sum(count) AS rows"),
            expr("sum(if(predicted = label, count, 0)) AS hits"),
        )
    )
    return label_counts.selectExpr(
        "coalesce(sum(rows), 0) AS test_rows",
        "sum(hits) / sum(rows) AS accuracy",
        "max(rows) / sum(rows) AS commonest_label_share",
    )
