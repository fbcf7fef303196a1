"""Elias-Fano encoding for compact storage of sorted non-negative integers."""

from __future__ import annotations

import struct

import numpy as np

_HEADER_FORMAT = "<IBQ"


def pack_rising(numbers: np.ndarray) -> bytes:
    """Encode non-decreasing, non-negative integers: low bits verbatim, high bits as unary gaps."""
    if not (count := len(numbers)):
        return b""
    base = np.uint64(numbers[0])
    numbers = np.ascontiguousarray(numbers.astype(np.uint64) - base, "<u8")
    width = max(int(numbers[-1]) // count, 1).bit_length() - 1
    low = np.unpackbits(
        numbers.view(np.uint8).reshape(count, 8), axis=1, bitorder="little"
    )
    positions = (numbers >> np.uint64(width)).astype(np.int64) + np.arange(count)
    high = np.zeros(positions[-1] + 1, np.uint8)
    high[positions] = 1
    bits = np.concatenate([low[:, :width].ravel(), high])
    return struct.pack(_HEADER_FORMAT, count, width, base) + np.packbits(bits).tobytes()


def unpack_rising(packed: bytes) -> np.ndarray:
    """Decode the output of ``pack_rising`` into unsigned 64-bit integers."""
    if not packed:
        return np.zeros(0, np.uint64)
    count, width, base = struct.unpack_from(_HEADER_FORMAT, packed)
    bits = np.unpackbits(
        np.frombuffer(packed, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
    )
    low = np.zeros((count, 64), np.uint8)
    low[:, :width] = bits[: count * width].reshape(count, width)
    high = (np.flatnonzero(bits[count * width :]) - np.arange(count)).astype(np.uint64)
    offsets = high << np.uint64(width) | np.packbits(low, bitorder="little").view("<u8")
    return offsets + np.uint64(base)
