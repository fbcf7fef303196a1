"""Queries that run each corpus operator on a directory of Parquet tables and return flat rows.

Texts, spans and ids are summarized as counts and digests, so that two runs are cheap to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2, size

from estate_audit.llm import byte_bpe, neighbours, toxicity
from estate_audit.llm.decontamination import find_leaks
from estate_audit.llm.license_scan import scan_licenses
from estate_audit.llm.main_text import extract_main_text
from estate_audit.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from estate_audit.llm.secret_scan import PATTERNS, TAGGED, find_secrets
from estate_audit.llm.sharding import assign_shards
from estate_audit.llm.token_files import read_token_files, write_token_files
from estate_audit.storage.files import resolve_output_dir

RECORD_OVERHEAD_BYTES = 16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the third of documents whose labels are held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on the labelled documents that aren't held out."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return toxicity.fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def load_bpe_vocabulary(tokenizer_dir: str | None = None) -> byte_bpe.Vocabulary:
    return byte_bpe.Vocabulary.from_ranks(
        _tokenizer_file(tokenizer_dir, "byte_bpe_50k.tiktoken")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and held-out flag."""
    scored = toxicity.score_toxicity(
        read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 40
) -> DataFrame:
    """Assign each document a shard and slot, ordered by text checksum and balanced by bytes."""
    doc_sizes = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id",
        f"bigint(coalesce(octet_length(text), 0)) + {RECORD_OVERHEAD_BYTES} AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
    )
    return assign_shards(doc_sizes, n_shards, key="text_crc32", size="size").selectExpr(
        *doc_sizes.columns,
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as kind:start:end, with counts and a pattern match digest."""

    def spans_expr(secrets: str) -> str:
        return f"array_join(transform({secrets}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    def count_expr(kind: str) -> str:
        return f"bigint(size(filter(secrets, s -> s.kind = '{kind}'))) AS n_{kind}"

    pattern_matches = f"filter(secrets, s -> s.kind <> '{TAGGED}')"
    return find_secrets(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        *map(count_expr, PATTERNS),
        f"sha2({spans_expr(pattern_matches)}, 256) AS base_sha256",
        f"{spans_expr('secrets')} AS spans",
        count_expr(TAGGED),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text, its length, and counts of removed blocks by reason."""
    return extract_main_text(read_table(spark, data_dir, "pages")).selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "repeated_blocks",
        "marked_blocks",
    )


def packed_token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write documents as bit-packed token ids, then read back offsets, lengths and checksums."""
    vocabulary = byte_bpe.Vocabulary.from_json(
        _tokenizer_file(tokenizer_dir, "byte_bpe_50k.json")
    )
    token_dir = resolve_output_dir(spark, output_dir, "token-files")
    write_token_files(
        read_table(spark, data_dir, "documents"), vocabulary, token_dir, end_id
    )
    return read_token_files(spark, token_dir, as_bytes=True).selectExpr(
        "doc_id",
        "start",
        "length(token_ids) DIV 4 AS n_tokens",
        "crc32(token_ids) AS ids_crc32",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    docs = read_table(spark, data_dir, "documents")
    return round_trip_digests(docs, load_bpe_vocabulary(tokenizer_dir)).drop(
        "token_ids"
    )


def round_trip_digests(docs: DataFrame, vocabulary: byte_bpe.Vocabulary) -> DataFrame:
    """Return the ``bpe_round_trip`` columns for ``docs``, followed by ``token_ids``."""
    return byte_bpe.round_trip(docs, vocabulary).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2("id_bytes", 256).alias("ids_sha256"),
        sha2("decoded_bytes", 256).alias("decoded_sha256"),
        "token_ids",
    )


def nearest_neighbours(
    spark: SparkSession, data_dir: str, k: int = 10, stride: int = 100
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each embedding whose id is divisible by ``stride``."""
    vectors = read_table(spark, data_dir, "embeddings")
    index = neighbours.build_index(vectors)
    queries = vectors.filter(col("vec_id") % stride == 0)
    return neighbours.search(
        index, queries, k, neighbours.probes_for_recall(index, queries, k)
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license name mentions, declared licenses and best match score."""

    def labels_expr(labels: str) -> str:
        return f"array_join(array_sort(array_distinct({labels})), ',')"

    return scan_licenses(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(mentions)) AS n_base",
        "array_min(mentions.word) AS first_word",
        "array_max(mentions.word) AS last_word",
        f"{labels_expr('mentions.label')} AS base_labels",
        f"{labels_expr('concat(mentions.label, licenses.label)')} AS labels",
        "coalesce(array_max(licenses.score), 0) AS score",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark matches and minimum edit distance."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, benchmark).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "bigint(size(leaks)) AS n_items",
        "array_join(transform(leaks, leak -> string(leak.item_id)), ',') AS items",
        "array_min(leaks.edits) AS fewest_edits",
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, words: int = 2
) -> DataFrame:
    """Cluster near-duplicate documents by ``words``-word shingles and flag the ones to keep."""
    return group_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(words=words)
    )


def _tokenizer_file(tokenizer_dir: str | None, name: str) -> str:
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"give the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(directory, name)
