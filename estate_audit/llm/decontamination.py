"""Detect documents that contain exact or near-duplicate copies of benchmark items.

The benchmark is indexed in batches of bounded size, and each index is sent to the executors to
avoid shuffling documents. See ``cgk`` for the embedding, hashing and exact verification.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array, array_sort, concat, expr, length, struct

from estate_audit.llm.batches import (
    RaggedArray,
    unique_column_name,
    sanitized_text,
    with_arrow_columns,
)
from estate_audit.llm.cgk import PassageIndex
from estate_audit.llm.words import TokenizedTexts
from estate_audit.storage.files import IterationCheckpointer

_LEAKS_TYPE = "array<struct<item_id: long, edits: int>>"
_ITEM_BATCH_SIZE = 256

Items = Iterator[tuple[int, np.ndarray]]


@dataclass(frozen=True)
class LeakageConfig:
    """Matching thresholds and index size for benchmark leak detection.

    A passage leaks an item if their word-level edit distance is at most ``edit_share`` times the
    item's length, ignoring case and punctuation. Passages at that limit are found with probability
    ``recall``. Items under ``min_words`` words are too short to prove a leak and are skipped. An
    item over ``excerpt_words`` words also matches on any span of that length, at the same ratio.

    Each index holds about ``index_words`` words at roughly 500 bytes each, with the words of those
    long items counted twice. Each additional index costs another pass over the documents.
    """

    edit_share: float = 0.1
    recall: float = 0.95
    min_words: int = 5
    excerpt_words: int = 64
    index_words: int = 250_000


def find_leaks(
    docs_df: DataFrame, benchmark_df: DataFrame, config: LeakageConfig = LeakageConfig()
) -> DataFrame:
    """Add ``leaks``, listing each ``item_id`` found anywhere in ``text`` and its minimum ``edits``.

    ``benchmark_df`` has ``item_id`` and ``text`` columns. Its rows are deduplicated, and a null id is
    reported as null. Leaks are sorted by item id, keeping only each id's closest text or excerpt.
    Null or empty text on either side matches nothing, as does an empty benchmark. Documents are
    processed independently, so duplicate rows, null ids and other columns are preserved.
    """
    result_df = docs_df.drop("leaks").withColumn("leaks", array().cast(_LEAKS_TYPE))
    batch_col = unique_column_name(result_df, "more_leaks")
    checkpointer = IterationCheckpointer(docs_df.sparkSession, "leaks")
    excerpt = config.excerpt_words if config.excerpt_words >= config.min_words else None
    for batch_idx, (item_ids, items) in enumerate(_item_batches(benchmark_df, config)):
        index = PassageIndex(items, config.edit_share, config.recall, excerpt=excerpt)
        result_df = _with_matches(
            checkpointer.advance(result_df) if batch_idx else result_df,
            batch_col,
            index,
            item_ids,
        )
        result_df = result_df.withColumn(
            "leaks", array_sort(concat("leaks", batch_col))
        ).drop(batch_col)
    is_closest = "place = 0 OR NOT leak.item_id <=> get(leaks, place - 1).item_id"
    return result_df.withColumn(
        "leaks", expr(f"filter(leaks, (leak, place) -> {is_closest})")
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, config: LeakageConfig = LeakageConfig()
) -> DataFrame:
    """Return the documents in which ``find_leaks`` finds no leaks, preserving all columns."""
    nested_df = docs_df.select("text", struct("*").alias("row"))
    return (
        find_leaks(nested_df, benchmark_df, config)
        .filter("size(leaks) = 0")
        .select("row.*")
    )


def _item_batches(
    benchmark_df: DataFrame, config: LeakageConfig
) -> Iterator[tuple[list[int], RaggedArray]]:
    items_df = benchmark_df.select(
        benchmark_df["item_id"].cast("long"), sanitized_text().alias("text")
    ).distinct()
    sorted_rows = items_df.orderBy(length("text"), "item_id", "text").toLocalIterator()
    item_ids, items, word_count = [], [], 0
    for item_id, word_hashes in _encode_items(sorted_rows):
        if len(word_hashes) < max(1, config.min_words):
            continue
        indexed_size = len(word_hashes) * (
            2 if len(word_hashes) > config.excerpt_words else 1
        )
        if items and word_count + indexed_size > config.index_words:
            yield item_ids, RaggedArray.of_rows(items)
            item_ids, items, word_count = [], [], 0
        item_ids.append(item_id)
        items.append(word_hashes)
        word_count += indexed_size
    if items:
        yield item_ids, RaggedArray.of_rows(items)


def _encode_items(rows: Iterator[Row]) -> Items:
    while batch := list(islice(rows, _ITEM_BATCH_SIZE)):
        item_ids, texts = zip(*batch)
        yield from zip(item_ids, _encode_words(pa.array(texts)))


def _with_matches(
    docs_df: DataFrame, output_col: str, index: PassageIndex, item_ids: list[int]
) -> DataFrame:
    def match_batch(texts: pa.Array) -> list[list[list[tuple]]]:
        leaks: list[list[tuple]] = [[] for _ in range(len(texts))]
        for (row, item), edits in index.matches(_encode_words(texts)).items():
            leaks[row].append((item_ids[item], edits))
        return [leaks]

    return with_arrow_columns(
        docs_df, sanitized_text(), f"{output_col} {_LEAKS_TYPE}", match_batch
    )


def _encode_words(texts: pa.Array) -> RaggedArray:
    word_hashes = TokenizedTexts.plain(texts).hashes()
    return RaggedArray(word_hashes.values.astype(np.uint32), word_hashes.offsets)
