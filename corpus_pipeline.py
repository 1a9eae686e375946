"""Training corpus pipeline: reject poor texts, keep one of each group of near duplicates, remove benchmark
passages' carriers, and encode what is left.

Each stage takes (spark, docs, folder of the other tables) and works on all that the stage before kept.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docshape.llm import quality
from docshape.llm.bpe_codec import ByteBpe, read_ranks
from docshape.llm.decontamination import without_contaminated
from docshape.llm.near_duplicates import without_near_duplicates
from docshape.llm.saved import saved
from docshape.llm.shipping import ship_package
from docshape.sources.tables import read_table


def good_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality.fit(docs, read_table(spark, root, "labels"))
    return docs.where(quality.score(F.col("text"), model) >= quality.KEEP_FROM)


def distinct_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


def uncontaminated_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without a notable share of benchmark passages."""
    return without_contaminated(docs, read_table(spark, root, "benchmark"))


def encoded_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with their token ids (`ids`, packed little-endian 32-bit integers) in place of the text."""
    codec = ByteBpe(read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")))
    encoded = docs.withColumn("ids", codec.encode(F.col("text"))).drop("text")
    return encoded.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", good_texts),
    ("near_duplicates", distinct_texts),
    ("decontamination", uncontaminated_texts),
    ("encoding", encoded_texts),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each one's result is saved before the next begins."""
    ship_package(spark)
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, root), name)
    return docs
