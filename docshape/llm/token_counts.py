"""Token counts of whole texts without their token ids.

Byte-level BPE encodes each pre-token on its own, so a text's count is a sum over its pre-tokens. Each
worker encodes a pre-token when it first meets it and keeps only its number of pieces; the pre-tokens of each
document are looked up in that table and their pieces summed, and no document's token ids are ever made.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from docshape.llm.pretokens import PretokenTable, text_groups


class _Counter:
    """A loaded tokenizer with the piece counts of pre-tokens seen so far, kept by each Python worker."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = [regex.escape(t["content"]) for t in json.loads(definition)["added_tokens"]]
        self.added = regex.compile("|".join(sorted(added, key=len, reverse=True)) or r"(?!)")
        self.table = PretokenTable(self._pieces)

    def _pieces(self, names: list[str]) -> list[list[int]]:
        return [[len(e)] for e in self.tokenizer.encode_batch_fast(names, add_special_tokens=False)]

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text: pieces summed over its pre-tokens, plus the added tokens between them."""
        segments = [self.added.split(text) for text in texts]
        rows, begin = self.table.rows([s for parts in segments for s in parts])
        total = np.append(0, np.cumsum(self.table.flat[self.table.start[rows]].astype(np.int64)))[begin]
        parts = np.array([len(p) for p in segments])
        last = np.cumsum(parts)
        return total[last] - total[last - parts] + parts - 1


@lru_cache(maxsize=2)
def _counter(definition: str) -> _Counter:
    return _Counter(definition)


def token_counts(text: Column, definition: str) -> Column:
    """Number of tokens of each text under a byte-level BPE tokenizer, given its JSON definition.

    No begin, end or padding tokens are counted and nothing is cut off. The strings of the tokenizer's
    special tokens count as one token each where they occur in a text, as the library encodes them by
    default. A null or empty text has 0 tokens.
    """
    rules = json.loads(definition)
    splitter = rules["pre_tokenizer"] or {}
    if splitter.get("type") != "ByteLevel" or splitter.get("add_prefix_space") or not splitter.get("use_regex", True) or rules["normalizer"]:
        raise ValueError("only byte-level BPE without normalisation can be counted by pre-token")

    @F.arrow_udf("long")
    def counted(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _counter(definition)
        for column in columns:
            yield pa.array(np.concatenate([np.zeros(0, np.int64), *map(counter.count, text_groups(column))]))

    return counted(text)
