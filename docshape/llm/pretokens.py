"""Splitting many texts at once into pre-tokens, the units that byte-level BPE encodes one by one.

Vocabularies of this family split text by one pattern, `SPLIT_PATTERN`. `PretokenTable` marks where it
would match with whole-array steps over the texts' characters, and remembers what was computed for each
distinct pre-token, so that only new ones reach an encoder.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex

from docshape.llm.wordbytes import mix

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Distinct pre-tokens that a Python worker remembers; beyond it the memory starts afresh.
REMEMBERED = 300_000
#: Characters of text handled in one go. A longer text is handled alone.
_TOGETHER = 1 << 18

_LETTER, _NUMBER, _OTHER, _SPACE = range(4)
_BASE = np.uint64(0xD1342543DE82EF95)
_INVERSE = np.uint64(pow(0xD1342543DE82EF95, -1, 1 << 64))


def text_groups(column: pa.Array, characters: int = _TOGETHER) -> Iterator[list[str]]:
    """The texts in order, in lists of about so many characters. Null is the empty text, and bytes that
    are not UTF-8 become the replacement character."""
    group, size = [], 0
    for value in column.cast(pa.large_binary()):
        group.append((value.as_py() or b"").decode("utf-8", "replace"))
        size += len(group[-1])
        if size >= characters:
            yield group
            group, size = [], 0
    if group:
        yield group


@cache
def _kinds() -> tuple[np.ndarray, np.ndarray]:
    """Kind and hash value of every character."""
    every = np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "surrogatepass")
    kinds = np.full(len(every), _OTHER, np.uint8)
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\s+")):
        for run in regex.finditer(pattern, every):
            kinds[run.start():run.end()] = kind
    return kinds, mix(np.arange(1, len(every) + 1, dtype=np.uint64))


def boundaries(characters: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where pre-tokens begin, in ascending order. `first` holds where the texts begin, and the end."""
    n = len(characters)
    kind = _kinds()[0][characters]
    begins = np.ones(n + 1, bool)
    begins[1:-1] = kind[1:] != kind[:-1]
    begins[first] = True
    # The last blank before a word parts from those before it, and a plain space joins the word.
    last = np.flatnonzero((kind[:-1] == _SPACE) & (kind[1:] != _SPACE))
    text_end = np.zeros(n + 1, bool)
    text_end[first] = True
    last = last[~text_end[last + 1]]
    begins[last] = True
    begins[last[characters[last] == 0x20] + 1] = False
    # English endings after an apostrophe that begins a pre-token.
    padded = np.concatenate([characters, np.zeros(3, characters.dtype)])
    quote = np.flatnonzero((characters == 0x27) & begins[:-1])
    one, two = padded[quote + 1], padded[quote + 2]
    inside_one, inside_two = ~text_end[quote + 1], ~text_end[quote + 1] & ~text_end[np.minimum(quote + 2, n)]
    short = quote[inside_one & np.isin(one, [ord(c) for c in "stmd"])]
    long = quote[inside_two & (((two == ord("e")) & ((one == ord("r")) | (one == ord("v")))) | ((one == ord("l")) & (two == ord("l"))))]
    begins[short + 1] = False
    begins[short + 2] = True
    begins[long + 1] = False
    begins[long + 3] = True
    return np.flatnonzero(begins[:-1])


def ragged(flat: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """flat[start:start + length] of every row, joined."""
    end = np.cumsum(length)
    if not len(end):
        return flat[:0]
    return flat[np.repeat(start - (end - length), length) + np.arange(end[-1])]


class PretokenTable:
    """Values (arrays of any length) of distinct pre-tokens, computed by `encode` for new ones only."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]]):
        self.encode = encode
        self.clear()

    def clear(self) -> None:
        self.hashes, self.row = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.start, self.length, self.flat = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def rows(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The table row of each pre-token of the texts, and the number of pre-tokens before each text."""
        joined = "".join(texts)
        characters = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        first = np.cumsum([0, *map(len, texts)])
        at = boundaries(characters, first) if len(characters) else np.zeros(0, np.int64)
        begin = np.searchsorted(at, first)
        if not len(at):
            return np.zeros(0, np.int64), begin
        end = np.append(at[1:], len(characters))
        powers = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(len(characters), _BASE)]))
        total = np.concatenate([[np.uint64(0)], np.cumsum(_kinds()[1][characters] * powers[:-1])])
        inverse = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(len(characters), _INVERSE)]))
        hashes = mix((total[end] - total[at]) * inverse[at])
        distinct, where, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.hashes) + len(distinct) > REMEMBERED:
            self.clear()
        place = np.searchsorted(self.hashes, distinct)
        new = np.append(self.hashes, np.uint64(0))[place] != distinct
        new |= place == len(self.hashes)
        if new.any():
            self._learn(distinct[new], place[new], [joined[a:b] for a, b in zip(at[where[new]], end[where[new]])])
            place = np.searchsorted(self.hashes, distinct)
        return self.row[place][which], begin

    def _learn(self, hashes: np.ndarray, place: np.ndarray, names: list[str]) -> None:
        values = self.encode(names)
        length = np.fromiter(map(len, values), np.int64, len(values))
        flat = np.fromiter((v for value in values for v in value), np.uint32, int(length.sum()))
        self.row = np.insert(self.row, place, np.arange(len(self.hashes), len(self.hashes) + len(hashes)))
        self.hashes = np.insert(self.hashes, place, hashes)
        self.start = np.append(self.start, len(self.flat) + np.cumsum(length) - length)
        self.length, self.flat = np.append(self.length, length), np.append(self.flat, flat)
