"""Words of many texts at once, straight from their UTF-8 bytes.

Tasks that hash, count or compare words work on Arrow buffers with whole-array numpy steps and make no
Python string per word. `blocks` cuts an Arrow batch into runs of whole texts of about `BLOCK_BYTES`, so
the working arrays stay small whatever the batch size; one text longer than that is a block of its own.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18

_rng = np.random.Generator(np.random.PCG64(20240607))
_BYTE_VALUES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}

#: Bytes that make up words, by kind of word.
NOT_BLANK = np.ones(256, bool)
NOT_BLANK[[0x20, *range(0x09, 0x0E)]] = False
LETTERS_AND_DIGITS = np.zeros(256, bool)
LETTERS_AND_DIGITS[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


class Words(NamedTuple):
    """Words of a block in text order: byte range within the block, and where each text's words begin
    (`first[i]:first[i + 1]` are the words of text i)."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def blocks(column: pa.Array | pa.ChunkedArray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(index of the first text, bytes, offsets of the texts within them) for runs of whole texts; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to


def lower(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return _LOWER[data]


def find(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> Words:
    """Maximal runs of the bytes in_word marks; no word spans two texts."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = in_word[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    before[offsets] = False
    start = np.flatnonzero(inside & ~before)
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside[1:]
    after[offsets[offsets > 0] - 1] = False
    end = np.flatnonzero(inside & ~after) + 1
    return Words(start, end, np.searchsorted(start, offsets))


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        have[0] = 1
        have = np.multiply.accumulate(have)
        if n <= 4 * BLOCK_BYTES:
            _powers[base] = have
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit values, so that their order is as good as random."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(data: np.ndarray, words: Words) -> np.ndarray:
    """64-bit hash of each word's bytes; the same bytes give the same hash everywhere."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power(_BASE, len(data)), out=total[1:])
    return mix((total[words.end] - total[words.start]) * _power(_INVERSE, len(data) + 1)[words.start])


_PLACE = _rng.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def gram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every n consecutive words, by the position of the first; they may span texts."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    total = np.full(len(hashes) - n + 1, n, np.uint64)
    for i in range(n):
        total += hashes[i : len(hashes) - n + 1 + i] * _PLACE[i]
    return mix(total)


#: Step of CRC-32 (reflected polynomial EDB88320) for each byte value.
_CRC = np.arange(256, dtype=np.uint32)
for _ in range(8):
    _CRC = np.where(_CRC & 1, _CRC >> 1 ^ np.uint32(0xEDB88320), _CRC >> 1)
#: Byte ranges up to this length are taken together, a byte of each at a time.
_SHORT = 64


def crc32(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Unsigned CRC-32 of each byte range."""
    length = end - start
    order = np.argsort(-np.minimum(length, _SHORT + 1), kind="stable")
    at, size = start[order], length[order]
    state = np.full(len(order), 0xFFFFFFFF, np.uint32)
    active = np.searchsorted(-size, -np.arange(1, _SHORT + 1), "right")
    for i, n in enumerate(active.tolist()):
        if not n:
            break
        state[:n] = _CRC[(state[:n] ^ data[at[:n] + i]) & 0xFF] ^ state[:n] >> 8
    result = np.empty(len(order), np.uint32)
    result[order] = ~state
    for i in np.flatnonzero(length > _SHORT).tolist():
        result[i] = zlib.crc32(data[start[i] : end[i]])
    return result
