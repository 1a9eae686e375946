"""Byte-level BPE encoding and decoding with a sentencepiece model made from the vocabulary itself.

A rank file lists byte strings with their merge ranks. Each becomes a piece of a sentencepiece BPE model:
its bytes mapped to one character each, its score the negative rank, so that the lowest rank merges first;
normalisation is the identity. Every pre-token is encoded on its own, and ids are decoded by the inverse
mapping. Ids equal the ranks.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as proto

from docshape.llm.pretokens import PretokenTable, ragged, text_groups

#: The character that stands for byte 0; the others follow. None of them is white space or special.
_FIRST = 0x100


def read_ranks(path: str) -> dict[bytes, int]:
    """Vocabulary of a rank file: one base64 byte string and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, filter(bytes.strip, lines))}


def sentencepiece_model(ranks: dict[bytes, int]) -> bytes:
    """Serialised sentencepiece BPE model whose ids are the ranks.

    The ranks must run from 0 without gaps and hold every single byte, so that no text needs an unknown
    piece; the one that the format demands comes last.
    """
    pieces = sorted(ranks, key=ranks.__getitem__)
    if [ranks[p] for p in pieces] != list(range(len(pieces))) or any(bytes([b]) not in ranks for b in range(256)):
        raise ValueError("ranks must run from 0 without gaps and cover all 256 bytes")
    model = proto.ModelProto()
    for rank, piece in enumerate(pieces):
        model.pieces.add(piece="".join([chr(_FIRST + b) for b in piece]), score=-float(rank), type=proto.ModelProto.SentencePiece.NORMAL)
    model.pieces.add(piece="<unk>", score=0, type=proto.ModelProto.SentencePiece.UNKNOWN)
    spec = model.trainer_spec
    spec.model_type, spec.vocab_size, spec.unk_id = proto.TrainerSpec.BPE, len(pieces) + 1, len(pieces)
    spec.bos_id = spec.eos_id = spec.pad_id = -1
    rule = model.normalizer_spec
    rule.name, rule.add_dummy_prefix, rule.remove_extra_whitespaces, rule.escape_whitespaces = "identity", False, False, False
    return model.SerializeToString()


def _mapped(texts: list[str]) -> list[str]:
    """The texts with each UTF-8 byte as one character; byte 255, which UTF-8 never has, parts them on the way."""
    flat = np.frombuffer(b"\xff".join([t.encode() for t in texts]), np.uint8)
    return (flat.astype("<u2") + _FIRST).tobytes().decode("utf-16-le").split(chr(_FIRST + 255))


class _Codec:
    """A loaded model with the encodings of pre-tokens seen so far, kept by each Python worker."""

    def __init__(self, model: bytes):
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.table = PretokenTable(lambda names: pieces.encode(_mapped(names), num_threads=1))
        names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size() - 1)]
        self.length = np.fromiter(map(len, names), np.int64, len(names))
        self.start = np.cumsum(self.length) - self.length
        self.flat = (np.frombuffer("".join(names).encode("utf-16-le"), "<u2") - _FIRST).astype(np.uint8)

    def encode(self, texts: list[str]) -> list[bytes]:
        rows, begin = self.table.rows(texts)
        length = self.table.length[rows]
        ids = ragged(self.table.flat, self.table.start[rows], length).astype("<u4")
        cut = np.append(0, np.cumsum(length))[begin]
        return [ids[a:b].tobytes() for a, b in zip(cut[:-1], cut[1:])]

    def decode(self, ids: bytes) -> bytes:
        ids = np.frombuffer(ids, "<u4")
        return ragged(self.flat, self.start[ids], self.length[ids]).tobytes()


@lru_cache(maxsize=2)
def _codec(model: bytes) -> _Codec:
    return _Codec(model)


class ByteBpe:
    """Encoder and decoder for columns of texts.

    `encode` gives the ids of each text as little-endian unsigned 32-bit integers, packed as training shards
    store them; a null or empty text has none. `decode` gives back the text's bytes exactly.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.model = sentencepiece_model(ranks)

    def encode(self, text: Column) -> Column:
        model = self.model

        @F.arrow_udf("binary")
        def encoded(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = _codec(model)
            for column in columns:
                yield pa.array([ids for group in text_groups(column) for ids in codec.encode(group)], pa.binary())

        return encoded(text)

    def round_trip(self, text: Column) -> Column:
        """(ids, decoded) of each text in one pass: its ids as `encode` gives them and the bytes they decode to."""
        model = self.model

        @F.arrow_udf("ids binary, decoded binary")
        def returned(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = _codec(model)
            for column in columns:
                ids = pa.array([ids for group in text_groups(column) for ids in codec.encode(group)], pa.binary())
                yield pa.StructArray.from_arrays(
                    [ids, pa.array([codec.decode(v.as_py()) for v in ids], pa.binary())], ["ids", "decoded"])

        return returned(text)

    def decode(self, ids: Column) -> Column:
        model = self.model

        @F.arrow_udf("binary")
        def decoded(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = _codec(model)
            for column in columns:
                yield pa.array([codec.decode(v.as_py() or b"") for v in column], pa.binary())

        return decoded(ids)
