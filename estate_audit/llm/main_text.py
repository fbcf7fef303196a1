"""Extract the main text of web pages by detecting boilerplate shared across a host's pages.

The token streams of a host's pages are concatenated, and a suffix array finds the long n-grams
shared by multiple distinct pages. Blocks covered by those n-grams are boilerplate; the remaining
unique text is content. Markup resolves two cases that repetition alone cannot: a paragraph shared
by two articles belongs to both, and a user comment is unique but not part of the article.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    greatest,
    lower,
    octet_length,
    regexp_extract,
    sqrt,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from estate_audit.llm.batches import (
    RaggedArray,
    distinct,
    sanitized_text,
    with_arrow_columns,
)
from estate_audit.llm.html_blocks import TextBlock, parse_blocks
from estate_audit.llm.rising import pack_rising, unpack_rising
from estate_audit.llm.selection import broadcast_if_small
from estate_audit.llm.suffix_array import (
    NgramIntervals,
    minimizers,
    page_counts,
    ngram_hashes,
)
from estate_audit.llm.words import TokenizedTexts

_HOST_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)"
# N-grams are aggregated by hash range. Each range holds at most this many full groups' n-grams.
_GROUPS_PER_RANGE = 4
# Minimizer hash table slots per byte of HTML. A collision only shuffles an n-gram unnecessarily.
_SLOTS_PER_BYTE = 4
_SLOTS_SCHEMA = "host long, group long, range long, slots binary"
_COUNTS_SCHEMA = (
    "host long, group long, range long, pages long, places binary, counts binary"
)
_NEWLINE_TO_SPACE = bytes.maketrans(b"\n", b" ")
_SIZE_BYTES = 4

# A page's tokens in UTF-8: one line per block, with its tag and words separated by single spaces.
TokenStream = bytes


@dataclass(frozen=True)
class BoilerplateConfig:
    """Boilerplate detection thresholds and input size limits for each suffix array.

    A block is repeated if at least ``coverage`` of it is covered by n-grams of ``run_tokens`` words
    and tags that also occur on other pages. To be removed from an article, it must also belong to
    the site template: it occurs on at least ``template_pages`` pages and on ``template_share`` of
    the host's pages.

    A host with more than ``group_pages`` pages or ``group_bytes`` of HTML is hash-partitioned into
    groups of that size, each with its own suffix array. N-gram page counts are then summed across
    groups, so these two settings bound task memory without affecting the result.
    """

    run_tokens: int = 8
    coverage: float = 0.8
    template_pages: int = 8
    template_share: float = 0.6
    group_pages: int = 256
    group_bytes: int = 8 * 2**20


def extract_main_text(
    pages_df: DataFrame, rule: BoilerplateConfig = BoilerplateConfig()
) -> DataFrame:
    """Extract the main text from each row's full ``html``.

    Returns ``page_id``, ``url``, ``text`` (one line per block), ``repeated_blocks`` (the number of
    blocks removed as repeats) and ``marked_blocks`` (the number removed only for their markup or
    position).

    Null or empty HTML yields empty text, and pages without a URL are treated as one host. Pages
    with identical blocks are counted once, so duplicate pages and rows all keep their text. A
    single-page host has no repeated blocks. Other input columns are ignored.
    """
    host_hash = xxhash64(lower(regexp_extract(sanitized_text("url"), _HOST_PATTERN, 1)))
    pages_df = pages_df.select(
        "page_id", "url", host_hash.alias("host"), sanitized_text("html").alias("html")
    )
    html_bytes = F.sum(octet_length("html"))
    num_groups = greatest(count("*") / rule.group_pages, html_bytes / rule.group_bytes)
    # Each group emits one row per range, so use fewer ranges for small groups than for large ones.
    num_ranges = greatest(
        sqrt(num_groups), html_bytes / (rule.group_bytes * _GROUPS_PER_RANGE)
    )
    hosts_df = pages_df.groupBy("host").agg(
        ceil(num_groups).alias("groups"),
        ceil(num_ranges).alias("ranges"),
        (html_bytes * _SLOTS_PER_BYTE + 1).alias("slot_count"),
    )
    large_hosts_df = broadcast_if_small(hosts_df.filter("groups > 1"))

    def parse_batch(texts: pa.Array) -> list[list]:
        page_blocks = [parse_blocks(html) for html in texts.to_pylist()]
        streams = [*map(_to_token_stream, page_blocks)]
        return [[*map(_serialize_page, streams, page_blocks)], [*map(_digest, streams)]]

    def extract_group(group: pa.Table, host_counts: pa.Table) -> pa.Table:
        encoded = group["blocks"].combine_chunks().dictionary_encode()
        records = _extract_pages(
            [*map(_deserialize_page, encoded.dictionary.to_pylist())], host_counts, rule
        )
        result = pa.Table.from_pylist(records).take(encoded.indices)
        return result.add_column(0, "url", group["url"]).add_column(
            0, "page_id", group["page_id"]
        )

    parsed_df = with_arrow_columns(
        pages_df, col("html"), "blocks binary, page long", parse_batch
    ).drop("html")
    partitioned_df = (
        parsed_df.join(large_hosts_df, "host", "left")
        .withColumn(
            "group", expr("pmod(xxhash64(page_id, url, blocks), coalesce(groups, 1))")
        )
        .repartition("host", "group")
    )
    page_id_ddl, url_ddl, *_ = (f"{name} {dtype}" for name, dtype in pages_df.dtypes)
    schema = f"{page_id_ddl}, {url_ddl}, text string, repeated_blocks long, marked_blocks long"
    grouped_counts = _count_ngrams_across_groups(partitioned_df, rule).groupBy(
        "host", "group"
    )
    return (
        partitioned_df.groupBy("host", "group")
        .cogroup(grouped_counts)
        .applyInArrow(extract_group, schema)
    )


def _count_ngrams_across_groups(
    partitioned_df: DataFrame, rule: BoilerplateConfig
) -> DataFrame:
    """Compute host-wide distinct page counts for the n-grams in each group of a split host.

    Most n-grams occur in only one group, where the local count is already the host-wide count.
    Groups therefore first compare minimizer slots, which costs a few bits per n-gram. Only n-grams
    whose slot also occurs in another group are then aggregated by full hash. This prefilter has no
    false negatives.

    Each row holds the ``counts`` of those n-grams in one hash ``range``, as cumulative sums, and
    their indices (``places``) into the group's sorted distinct hashes. Every group has a row for
    range 0, in which ``pages`` is the host's distinct page count.
    """

    def list_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Filter here rather than in the query plan so that Spark can reuse the groups' shuffle.
            yield batch.select(["host", "group", "page"]).filter(
                batch["groups"].is_valid()
            )

    def list_slots(group: pa.Table) -> pa.Table:
        return (
            _list_slots_by_range(group, rule)
            if group["groups"][0].is_valid
            else pa.table({})
        )

    def list_ngrams(group: pa.Table, metadata: pa.Table) -> pa.Table:
        if not group["groups"][0].is_valid:
            return pa.table({})
        assigned_pages = set(metadata["page"].drop_null().to_pylist())
        return _list_ngrams_by_range(
            group,
            assigned_pages,
            _unpack_sorted_rows(metadata["slots"].drop_null()).values,
            rule,
        )

    # Duplicates of a page may span several groups, so count it only in the lowest-numbered one.
    pages_df = partitioned_df.mapInArrow(list_pages, "host long, group long, page long")
    assignments_df = pages_df.groupBy("host", "page").agg(F.min("group").alias("group"))
    slots_df = partitioned_df.groupBy("host", "group").applyInArrow(
        list_slots, _SLOTS_SCHEMA
    )
    shared_slots_df = slots_df.groupBy("host", "range").applyInArrow(
        _filter_shared_slots, _SLOTS_SCHEMA
    )
    metadata_df = assignments_df.unionByName(
        shared_slots_df.drop("range"), allowMissingColumns=True
    )
    cogrouped = partitioned_df.groupBy("host", "group").cogroup(
        metadata_df.groupBy("host", "group")
    )
    partial_counts_df = cogrouped.applyInArrow(
        list_ngrams, f"{_COUNTS_SCHEMA}, runs binary"
    )
    return partial_counts_df.groupBy("host", "range").applyInArrow(
        _sum_ngram_counts, _COUNTS_SCHEMA
    )


def _list_slots_by_range(group: pa.Table, rule: BoilerplateConfig) -> pa.Table:
    """Return the distinct minimizer slots of a group's n-grams, partitioned by range."""
    tokens = _TokenHashes(_streams(group))
    slot_count = group["slot_count"][0].as_py()
    slots = tokens.slots(rule.run_tokens, slot_count)[
        tokens.starts(rule.run_tokens).values
    ]
    # Adjacent n-grams usually share a slot, so drop consecutive duplicates before sorting.
    slots = distinct(np.concatenate([slots[:1], slots[1:][slots[1:] != slots[:-1]]]))
    rows, slices = _split_by_range(group, slots, slot_count)
    return rows.append_column(
        "slots", _pack_sorted_rows(slots[part] for part in slices)
    )


def _filter_shared_slots(listed: pa.Table) -> pa.Table:
    """Keep only the slots that occur in multiple groups, for one host and range."""
    slots = _unpack_sorted_rows(listed["slots"])
    _, slot_ids, group_counts = np.unique(
        slots.values, return_inverse=True, return_counts=True
    )
    shared_masks = RaggedArray(group_counts[slot_ids] > 1, slots.offsets)
    shared_slots = _pack_sorted_rows(
        row[mask] for row, mask in zip(slots, shared_masks)
    )
    return listed.select(["host", "group", "range"]).append_column(
        "slots", shared_slots
    )


def _list_ngrams_by_range(
    group: pa.Table,
    assigned_pages: set[int],
    shared_slots: np.ndarray,
    rule: BoilerplateConfig,
) -> pa.Table:
    """Return hashes of n-grams in shared slots and their counts over ``assigned_pages``, by range."""
    streams = _streams(group)
    tokens = _TokenHashes(streams)
    starts = tokens.starts(rule.run_tokens)
    hashes = tokens.hashes(rule.run_tokens)[starts.values]
    slots = tokens.slots(rule.run_tokens, group["slot_count"][0].as_py())[starts.values]
    candidates = np.flatnonzero(pc.is_in(slots, pa.array(shared_slots)).to_numpy(False))
    candidate_hashes, ngram_ids = np.unique(hashes[candidates], return_inverse=True)
    ngrams_by_page = RaggedArray.of_pairs(
        starts.rows_of(candidates), ngram_ids, len(streams)
    )
    is_assigned = np.array([_digest(stream) in assigned_pages for stream in streams])
    counts = np.bincount(
        ngrams_by_page.values[is_assigned[ngrams_by_page.owners]],
        minlength=len(candidate_hashes),
    )
    hash_indices = np.searchsorted(distinct(hashes), candidate_hashes)
    rows, slices = _split_by_range(group, candidate_hashes, 2**64)
    return (
        rows.append_column("pages", pa.repeat(len(assigned_pages), len(rows)))
        .append_column(
            "places", _pack_sorted_rows(hash_indices[part] for part in slices)
        )
        .append_column(
            "counts", _pack_sorted_rows(counts[part].cumsum() for part in slices)
        )
        .append_column(
            "runs", _pack_sorted_rows(candidate_hashes[part] for part in slices)
        )
    )


def _sum_ngram_counts(listed: pa.Table) -> pa.Table:
    """Replace each group's partial counts with totals across all groups, for one host and range."""
    ngrams = _unpack_sorted_rows(listed["runs"])
    _, ngram_ids = np.unique(ngrams.values, return_inverse=True)
    totals = RaggedArray(
        np.bincount(ngram_ids, _counts(listed["counts"]))[ngram_ids], ngrams.offsets
    )
    return (
        listed.select(["host", "group", "range"])
        .append_column("pages", pa.repeat(pc.sum(listed["pages"]), len(listed)))
        .append_column("places", listed["places"])
        .append_column("counts", _pack_sorted_rows(row.cumsum() for row in totals))
    )


def _split_by_range(
    group: pa.Table, sorted_values: np.ndarray, upper_bound: int
) -> tuple[pa.Table, list[slice]]:
    """Range-partition values, returning a key row and a slice for range 0 and each non-empty range."""
    num_ranges = group["ranges"][0].as_py()
    lower_bounds = np.arange(num_ranges, dtype=np.uint64) * np.uint64(
        (upper_bound - 1) // num_ranges
    )
    offsets = np.append(
        np.searchsorted(sorted_values, lower_bounds), len(sorted_values)
    )
    range_ids = np.union1d([0], np.flatnonzero(np.diff(offsets)))
    keys = {
        name: pa.repeat(group[name][0], len(range_ids)) for name in ("host", "group")
    }
    return pa.table(keys | {"range": range_ids}), [
        slice(offsets[i], offsets[i + 1]) for i in range_ids
    ]


def _pack_sorted_rows(rows: Iterator[np.ndarray]) -> pa.Array:
    return pa.array([*map(pack_rising, rows)], pa.binary())


def _unpack_sorted_rows(packed: pa.ChunkedArray) -> RaggedArray:
    return RaggedArray.of_rows([*map(unpack_rising, packed.to_pylist())])


def _counts(cumulative_counts: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate(
        [
            np.diff(row.astype(np.int64), prepend=0)
            for row in _unpack_sorted_rows(cumulative_counts)
        ]
    )


def _streams(group: pa.Table) -> list[TokenStream]:
    return [
        *{
            stream
            for stream, _ in map(_deserialize_page, set(group["blocks"].to_pylist()))
        }
    ]


def _to_token_stream(blocks: list[TextBlock]) -> TokenStream:
    return "\n".join([f"<{block.tag}> {block.text}" for block in blocks]).encode()


def _digest(stream: TokenStream) -> int:
    return xxh3_64_intdigest(stream) >> 1


class _TokenHashes:
    """Hashed tokens (words and tags) for a set of pages. Hashes are consistent across groups."""

    def __init__(self, streams: list[TokenStream]):
        token_hashes = TokenizedTexts.of(
            pa.array(streams, pa.large_binary()), _NEWLINE_TO_SPACE
        ).hashes()
        self._streams = streams
        self._hashes = token_hashes.values & np.uint64(2**63 - 1)
        self.pages = RaggedArray(self._hashes.view(np.int64), token_hashes.offsets)

    def starts(self, ngram_size: int) -> RaggedArray:
        """Return, for each page, the start positions of n-grams that fit within the page."""
        num_ngrams = np.maximum(self.pages.lengths - ngram_size + 1, 0)
        local_starts = RaggedArray.counting(num_ngrams)
        return RaggedArray(
            np.repeat(self.pages.offsets[:-1], num_ngrams) + local_starts.values,
            local_starts.offsets,
        )

    def hashes(self, ngram_size: int) -> np.ndarray:
        """Return the hash of the n-gram starting at each token."""
        return ngram_hashes(self._hashes, ngram_size)

    def slots(self, ngram_size: int, slot_count: int) -> np.ndarray:
        """Return the minimizer slot of the n-gram starting at each token."""
        return minimizers(self._hashes, ngram_size) % np.uint64(slot_count)

    def spreads(self, counts: RaggedArray, coverage: float) -> list[list[int]]:
        """Return each block's page frequency: the highest count ``coverage`` of its tokens reach."""
        lines = [stream.splitlines() for stream in self._streams]
        lengths = [line.count(b" ") + 1 for page in lines for line in page]
        blocks = RaggedArray.of_lengths(counts.values, lengths)
        upper_bound = int(counts.values.max(initial=0)) + 1
        sorted_keys = np.sort(
            blocks.owners * upper_bound + blocks.values, kind="stable"
        )
        page_freqs = (
            sorted_keys[
                blocks.offsets[1:] - np.ceil(coverage * blocks.lengths).astype(int)
            ]
            % upper_bound
        )
        return [
            page.tolist()
            for page in RaggedArray.of_lengths(page_freqs, [*map(len, lines)])
        ]


def _extract_pages(
    pages: list[tuple[TokenStream, bytes]],
    host_counts: pa.Table,
    rule: BoilerplateConfig,
) -> list[dict]:
    """Extract the main text of a group's pages. ``host_counts`` is empty for an unsplit host."""
    unique_streams = list(dict.fromkeys(stream for stream, _ in pages))
    tokens = _TokenHashes(unique_streams)
    if len(host_counts):
        host_counts = host_counts.sort_by("range")
        ngrams = NgramIntervals(tokens.pages, rule.run_tokens)
        hashes, hash_indices = np.unique(
            tokens.hashes(rule.run_tokens)[ngrams.starts], return_inverse=True
        )
        totals = np.zeros(len(hashes), np.int64)
        totals[_unpack_sorted_rows(host_counts["places"]).values] = _counts(
            host_counts["counts"]
        )
        ngram_freqs = np.maximum(
            ngrams.holders(np.ones(len(unique_streams), bool)), totals[hash_indices]
        )
        counts = ngrams.around(ngram_freqs)
        num_host_pages = host_counts["pages"][0].as_py()
    else:
        counts = page_counts(tokens.pages, rule.run_tokens)
        num_host_pages = len(unique_streams)
    page_freqs = dict(zip(unique_streams, tokens.spreads(counts, rule.coverage)))
    template_threshold = max(rule.template_pages, rule.template_share * num_host_pages)
    return [
        _extract_page(
            _decode_blocks(stream, layout),
            page_freqs[stream],
            [n >= template_threshold for n in page_freqs[stream]],
        )
        for stream, layout in pages
    ]


def _extract_page(
    blocks: list[TextBlock], page_freqs: list[int], template_mask: list[bool]
) -> dict:
    """Remove boilerplate from one page, given the number of pages each of its blocks occurs on."""
    content = [
        (block, freq)
        for block, freq in zip(blocks, page_freqs)
        if not block.is_furniture
    ]
    is_main_content = _main_content_predicate(content)
    # Blocks only slightly more frequent than the page's rarest belong to a much-duplicated article.
    min_freq = min(
        (freq for block, freq in content if is_main_content(block)), default=0
    )
    keep_mask = [
        is_main_content(block)
        and not block.is_furniture
        and (not is_template or freq < 2 * min_freq)
        for block, freq, is_template in zip(blocks, page_freqs, template_mask)
    ]
    num_repeated = sum(
        freq > 1 for freq, keep in zip(page_freqs, keep_mask) if not keep
    )
    return {
        "text": "\n".join(block.text for block, keep in zip(blocks, keep_mask) if keep),
        "repeated_blocks": num_repeated,
        "marked_blocks": keep_mask.count(False) - num_repeated,
    }


def _main_content_predicate(
    content: list[tuple[TextBlock, int]],
) -> Callable[[TextBlock], bool]:
    """Build a predicate that tests whether a block is in the page's main content region.

    The region is the article or main element with the most text, weighted by inverse page
    frequency. If there is neither, it is every container holding one of the page's least frequent
    blocks, excluding blocks that are mostly links.
    """
    for landmark in ("article", "main"):
        scores: Counter[int] = Counter()
        for block, freq in content:
            if element_id := getattr(block, landmark):
                scores[element_id] += len(block.text) / freq
        if scores:
            best_id = max(scores, key=scores.get)
            return lambda block: getattr(block, landmark) == best_id

    prose_blocks = [(block, freq) for block, freq in content if not block.is_links]
    min_freq = min((freq for _, freq in prose_blocks), default=0)
    containers = {block.container for block, freq in prose_blocks if freq == min_freq}
    return lambda block: block.container in containers and not block.is_links


def _serialize_page(stream: TokenStream, blocks: list[TextBlock]) -> bytes:
    """Serialize a page for the shuffle as one line of block layout followed by its token stream.

    This lets stages that only compare tokens skip decoding the blocks. Zstandard compresses text
    much better than Spark's default codec.
    """
    layout = json.dumps([block[2:] for block in blocks], separators=(",", ":")).encode()
    payload = b"\n".join([layout, stream])
    return len(payload).to_bytes(_SIZE_BYTES, "little") + pa.compress(
        payload, "zstd", asbytes=True
    )


def _deserialize_page(packed: bytes) -> tuple[TokenStream, bytes]:
    size = int.from_bytes(packed[:_SIZE_BYTES], "little")
    payload = pa.decompress(packed[_SIZE_BYTES:], size, "zstd", asbytes=True)
    layout, _, stream = payload.partition(b"\n")
    return stream, layout


def _decode_blocks(stream: TokenStream, layout: bytes) -> list[TextBlock]:
    lines = zip(stream.decode().split("\n"), json.loads(layout))
    return [TextBlock._make(line[1:].split("> ", 1) + fields) for line, fields in lines]
