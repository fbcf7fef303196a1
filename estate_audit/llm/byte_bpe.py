"""Byte-level BPE encoding and decoding with the ``tokenizers`` library, over Arrow batches.

The library works on characters, so each byte is mapped to one printable character. Decoding inverts
that mapping and concatenates the bytes before reading them as UTF-8, since a token may hold part
of a character. Neither encoding nor decoding requires a shuffle.
"""

from __future__ import annotations

import base64
import json
from array import array
from dataclasses import dataclass
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from estate_audit.llm.batches import RaggedArray, sanitized_text, with_arrow_columns

# Standard byte-level pre-tokenization pattern: contractions, letters, digits, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Printable Latin-1 bytes map to themselves; the rest map to code points starting at 256.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_REMAPPED_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE]
_BYTE_TO_CHARACTER = {byte: 256 + i for i, byte in enumerate(_REMAPPED_BYTES)}
_CHARACTER_TO_BYTE = {character: byte for byte, character in _BYTE_TO_CHARACTER.items()}

_MAX_CACHED_PIECES = 600_000
_MAX_CACHED_PIECE_LENGTH = 32

# Bit flags for byte classes. _SOLID marks bytes that never start a whitespace character; non-ASCII
# Unicode spaces start with C2 or E1 to E3.
_BLANK, _LETTER, _SOLID, _OTHER_ASCII = 1, 2, 4, 8
_BYTE_CLASSES = {
    _BLANK: b"\t\n\v\f\r ",
    _LETTER: ascii_letters.encode(),
    _SOLID: bytes(set(range(0x21, 0x100)) - {0xC2, 0xE1, 0xE2, 0xE3}),
    _OTHER_ASCII: bytes(set(range(0x80)) - set(ascii_letters.encode())),
}
_BYTE_TO_CLASS = bytes(
    sum(flag for flag in _BYTE_CLASSES if byte in _BYTE_CLASSES[flag])
    for byte in range(256)
)


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer and the bytes of each token id, so executors need no file access."""

    definition: str
    tokens: pa.Array

    @classmethod
    def from_ranks(cls, path: str) -> Vocabulary:
        """Load a ``.tiktoken`` file, where each merge takes the rank of the merged token."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        ranks = {
            _bytes_to_characters(base64.b64decode(token)): int(rank)
            for token, rank in lines
        }
        merges = [
            (token[:i], token[i:])
            for token in sorted(ranks, key=ranks.get)
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        return cls(tokenizer.to_str(), _token_bytes(ranks))

    @classmethod
    def from_json(cls, path: str) -> Vocabulary:
        """Load a tokenizer file. It must be byte-level, lossless and use the standard pattern."""
        definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        is_standard = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        if (
            config.get("normalizer")
            or pre_tokenizer.get("add_prefix_space")
            or not is_standard
        ):
            raise ValueError(f"{path} is not a lossless byte-level tokenizer")
        added_tokens = {
            token["content"]: token["id"] for token in config.get("added_tokens", [])
        }
        return cls(definition, _token_bytes(config["model"]["vocab"] | added_tokens))

    def __len__(self) -> int:
        return len(self.tokens)


class Encoder:
    """Encodes texts as token ids within one task, caching the ids of distinct pieces of text.

    Special token strings are encoded as ordinary text.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        self._known: dict[str, bytes] = {}

    def __reduce__(self) -> tuple:
        """Pickle only the vocabulary, so each task builds a fresh encoder."""
        return Encoder, (self._vocabulary,)

    def __call__(self, texts: pa.Array) -> RaggedArray:
        if len(self._known) > _MAX_CACHED_PIECES:
            self._known.clear()
        pieces, piece_offsets = _split_into_pieces(texts)
        dict_array = pieces.dictionary_encode()
        get_cached = self._known.get
        unique_pieces = dict_array.dictionary.to_numpy(zero_copy_only=False)
        packed = pa.array(
            [get_cached(piece) or self._ids(piece) for piece in unique_pieces],
            pa.large_binary(),
        )
        id_bytes = _to_ragged_bytes(packed.take(dict_array.indices))
        return RaggedArray(
            id_bytes.values.view(np.int32), id_bytes.offsets[piece_offsets] // 4
        )

    def _ids(self, piece: str) -> bytes:
        """Return a piece's packed ids. A plain word is one match, so it skips pre-tokenization."""
        if piece.removeprefix(" ").isalpha():
            ids = [
                token.id for token in self._merge(_bytes_to_characters(piece.encode()))
            ]
        else:
            ids = self._tokenizer.encode(piece, add_special_tokens=False).ids
        packed = array("i", ids).tobytes()
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            self._known[piece] = packed
        return packed


def encode(
    docs_df: DataFrame, vocabulary: Vocabulary, offsets: bool = True
) -> DataFrame:
    """Add ``token_ids`` for each untruncated ``text`` and, optionally, their character offsets.

    ``token_starts`` and the exclusive ``token_ends`` are measured in code points. If a character is
    split across tokens, each of them spans the whole character. Null or empty text has no tokens.
    Rows are processed independently, so duplicate rows and null ids are preserved, as are other
    columns unless their names collide with the output columns.
    """
    encoder = Encoder(vocabulary)
    if not offsets:
        return with_arrow_columns(
            docs_df, sanitized_text(), "token_ids array<int>", lambda t: [encoder(t)]
        )
    char_counts, starts_mid_char = _character_counts(vocabulary.tokens)

    def encode_with_offsets(texts: pa.Array) -> list[RaggedArray]:
        ids = encoder(texts)
        positions = np.concatenate([[0], np.cumsum(char_counts[ids.values])])
        base = np.repeat(positions[ids.offsets[:-1]], ids.lengths)
        starts = positions[:-1] - base - starts_mid_char[ids.values]
        ends = positions[1:] - base
        return [ids, RaggedArray(starts, ids.offsets), RaggedArray(ends, ids.offsets)]

    schema = "token_ids array<int>, token_starts array<int>, token_ends array<int>"
    return with_arrow_columns(docs_df, sanitized_text(), schema, encode_with_offsets)


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded_bytes`` and ``decoded_text`` columns from each row's ``token_ids``.

    If the ids start or end mid-character, the bytes are still exact and the text has U+FFFD there.
    A null list decodes as empty; a list containing a null or an unknown id decodes as null.
    """
    decoded_df = with_arrow_columns(
        encoded_df,
        col("token_ids"),
        "decoded_bytes binary",
        lambda id_lists: [
            _concat_tokens(RaggedArray.of_lists(id_lists), vocabulary.tokens)
        ],
    )
    return decoded_df.withColumn(
        "decoded_text", expr("make_valid_utf8(string(decoded_bytes))")
    )


def round_trip(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in one pass, so callers can verify that tokenization is lossless.

    Adds ``token_ids``, ``id_bytes`` (the same ids as little-endian unsigned 32-bit integers)
    and ``decoded_bytes``.
    """
    encoder = Encoder(vocabulary)

    def encode_and_decode(texts: pa.Array) -> list:
        ids = encoder(texts)
        return [ids, ids.to_bytes("<u4"), _concat_tokens(ids, vocabulary.tokens)]

    schema = "token_ids array<int>, id_bytes binary, decoded_bytes binary"
    return with_arrow_columns(docs_df, sanitized_text(), schema, encode_and_decode)


def _concat_tokens(ids: RaggedArray, tokens: pa.Array) -> pa.Array:
    in_range = (ids.values >= 0) & (ids.values < len(tokens))
    parts = tokens.take(pa.array(ids.values, mask=~in_range).cast(pa.int32()))
    return pc.binary_join(
        pa.ListArray.from_arrays(ids.offsets.astype(np.int32), parts), b""
    )


def _split_into_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return pieces that can be tokenized independently, and the offset of each text's first piece.

    A pattern match always ends between an ASCII letter and an ASCII non-letter, and before the last
    whitespace character preceding more text. Unless that character is a space, it is its own match.
    """
    content = _to_ragged_bytes(texts.cast(pa.large_binary()))
    byte_classes = np.frombuffer(
        content.values.tobytes().translate(_BYTE_TO_CLASS), np.uint8
    )
    current_class = byte_classes[:-1]
    next_class = byte_classes[1:]
    is_boundary = np.zeros(len(byte_classes) + 1, bool)
    is_boundary[content.offsets] = True
    in_same_text = ~is_boundary[1:-1]
    is_last_whitespace = (
        (current_class & _BLANK > 0) & (next_class & _SOLID > 0) & in_same_text
    )
    is_boundary[1:-1] |= (current_class & _LETTER > 0) & (next_class & _OTHER_ASCII > 0)
    is_boundary[1:-1] |= is_last_whitespace & (content.values[:-1] != ord(" "))
    is_boundary[:-2] |= is_last_whitespace
    boundaries = np.flatnonzero(is_boundary)
    pieces = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, *map(pa.py_buffer, (boundaries, content.values))
    )
    return pieces, np.searchsorted(boundaries, content.offsets)


def _to_ragged_bytes(values: pa.LargeBinaryArray) -> RaggedArray:
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _bytes_to_characters(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CHARACTER)


def _token_bytes(vocab: dict[str, int]) -> pa.Array:
    tokens = {
        i: text.translate(_CHARACTER_TO_BYTE).encode("latin-1")
        for text, i in vocab.items()
    }
    return pa.array([tokens.get(i) for i in range(max(tokens) + 1)], pa.binary())


def _character_counts(tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return how many characters start in each token, and whether it starts mid-character."""
    is_continuation = [
        [byte & 0xC0 == 0x80 for byte in token or b""] for token in tokens.to_pylist()
    ]
    char_counts = np.array([flags.count(False) for flags in is_continuation])
    return char_counts, np.array([any(flags[:1]) for flags in is_continuation])
