"""Training corpus pipeline: filter, deduplicate, decontaminate, redact and tokenize documents.

Each stage takes a SparkSession, the previous stage's output, and the input directory, which also
contains the ``labels`` and ``benchmark`` tables. Every stage except the last preserves its input
columns, regardless of their names. Texts are never truncated. Null and empty texts pass every
filter and produce no tokens, and an empty input produces an empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, xxhash64

from estate_audit.llm import queries
from estate_audit.llm.batches import unique_column_name
from estate_audit.llm.decontamination import drop_contaminated
from estate_audit.llm.near_duplicates import drop_near_duplicates
from estate_audit.llm.secret_scan import redact_secrets
from estate_audit.llm.toxicity import THRESHOLD, score_toxicity
from estate_audit.storage.files import resolve_output_dir
from estate_audit.storage.tables import write_output_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows flagged as toxic by a classifier trained on the labeled documents in ``sf_dir``."""
    score_col = unique_column_name(docs, "score")
    scored = score_toxicity(docs, queries.toxicity_model(spark, sf_dir), score_col)
    return scored.filter(col(score_col) < THRESHOLD).drop(score_col)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain an exact or near match of an item in the ``benchmark`` table."""
    return drop_contaminated(docs, queries.read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping rows, and recompute ``n_chars`` for texts that changed."""
    if "n_chars" not in docs.columns:
        return redact_secrets(docs)
    hash_col = unique_column_name(docs, "text_hash")
    masked = redact_secrets(docs.withColumn(hash_col, xxhash64("text")))
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    n_chars = when(xxhash64("text") == masked[hash_col], masked["n_chars"]).otherwise(
        length
    )
    return masked.withColumn("n_chars", n_chars).drop(hash_col)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and of the decoded bytes."""
    return queries.round_trip_digests(docs, queries.load_bpe_vocabulary())


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", mask_secrets),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage's output is written to ``<output_dir>/<stage>`` as Parquet and read back by the next.
    """
    output_root = resolve_output_dir(spark, output_dir, "corpus")
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_output_table(stage(spark, docs, sf_dir), output_root, name)
    return docs
