"""Segmentation of databases by option usage."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, explode, expr, lit

from estate_audit.analysis.patterns import used_option_sets
from estate_audit.reports.evidence import DATABASE_KEY
from estate_audit.session import run_concurrently
from estate_audit.storage.files import materialize

# K-means is prone to poor local optima on binary vectors, so keep the best of several runs.
NUM_INITIALIZATIONS = 3


def segment_databases_by_usage(
    evidence: DataFrame, num_segments: int, seed: int
) -> DataFrame:
    """Cluster databases by used options with k-means, and add the distance to their centroid."""
    option_sets = materialize(used_option_sets(evidence), "option-sets")
    if option_sets.isEmpty():
        return _with_centroid_distance(option_sets.withColumn("segment", lit(0)))
    num_options = option_sets.select(explode("options")).distinct().count()
    vectorizer = CountVectorizer(
        inputCol="options", outputCol="features", vocabSize=num_options
    )
    vectors = vectorizer.fit(option_sets).transform(option_sets)
    k_means = KMeans(k=num_segments, tol=0.01, predictionCol="segment")
    fit_tasks = [
        partial(k_means.fit, vectors, {k_means.seed: seed + n})
        for n in range(NUM_INITIALIZATIONS)
    ]
    models = run_concurrently(option_sets.sparkSession, *fit_tasks)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return _with_centroid_distance(best_model.transform(vectors))


def _with_centroid_distance(assignments: DataFrame) -> DataFrame:
    """Compute each database's squared Euclidean distance to its segment's centroid.

    Centroids are recomputed because the model's centers lag one assignment step behind.
    """
    segment_sizes = assignments.groupBy("segment").agg(expr("count(*) AS members"))
    centroids = (
        assignments.select("segment", explode("options").alias("option"))
        .groupBy("segment", "option")
        .count()
        .join(segment_sizes, "segment")
        .groupBy("segment")
        .agg(
            expr(
                "map_from_entries(collect_list(struct(option, count / members))) AS mean"
            ),
            expr("sum(pow(count / members, 2)) AS squared_length"),
        )
    )
    distance_expr = "aggregate(options, squared_length, (sum, option) -> sum + 1 - 2 * mean[option])"
    # Centroids are small enough to broadcast: one row per segment.
    return assignments.join(broadcast(centroids), "segment").selectExpr(
        *DATABASE_KEY,
        "size(options) AS used_options",
        "segment",
        f"greatest({distance_expr}, 0D) AS distance",
    )
