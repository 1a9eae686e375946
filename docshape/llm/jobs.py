"""The corpus operators applied to a folder of tables, each as one query of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docshape.llm import decontamination, language_model, quality
from docshape.llm.bpe_codec import ByteBpe, read_ranks
from docshape.llm.divergence import source_divergence
from docshape.llm.licences import licences
from docshape.llm.main_text import main_text, train_extractor
from docshape.llm.near_duplicates import near_duplicates
from docshape.llm.neighbours import nearest_neighbours
from docshape.llm.ngram_join import similar_documents
from docshape.llm.resampling import resample
from docshape.llm.sharding import assign_shards
from docshape.llm.shipping import ship_package
from docshape.llm.token_counts import token_counts
from docshape.sources.tables import read_table

#: Token limit of a training context; longer documents are flagged.
CONTEXT_TOKENS = 1024


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    ship_package(spark)
    return read_table(spark, root, name)


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, with the rows never learned from marked."""
    docs = _table(spark, root, "documents")
    model = quality.fit(docs, _table(spark, root, "labels"))
    scored = docs.select("doc_id", quality.held_out(F.col("doc_id")).alias("held_out"),
                         quality.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.KEEP_FROM).cast("int"))


def document_token_counts(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Tokens of every document, and whether they exceed a training context."""
    with open(tokenizer or _tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    counted = _table(spark, root, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_counts(F.col("text"), definition).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_token_ids(spark: SparkSession, root: str, ranks: str | None = None) -> DataFrame:
    """Every document encoded and decoded again, with digests of the ids and of the decoded bytes."""
    codec = ByteBpe(read_ranks(ranks or _tokenizer_file("byte_bpe_multi_50k.tiktoken")))
    encoded = _table(spark, root, "documents").select("doc_id", codec.round_trip(F.col("text")).alias("r"))
    return encoded.select("doc_id", (F.octet_length("r.ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("r.ids", 256).alias("ids_sha256"), F.sha2("r.decoded", 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents on shingles of four words, with the one to keep of each."""
    return near_duplicates(_table(spark, root, "documents"), words=4).drop("text_hash")


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that repeat passages of the benchmark, and the items they come from."""
    hits = decontamination.benchmark_hits(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return hits.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                       F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
                       decontamination.is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"))


def document_shards(spark: SparkSession, root: str, shards: int = 24) -> DataFrame:
    """Every document in one of `shards` shards of equal row counts, with its place there."""
    rows = _table(spark, root, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return assign_shards(rows, shards).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                              F.lit(None).cast("int").alias("grown_shard"))


def document_log_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document, by token counts and by the neural model, both learned without the held-out fifth."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    scores = language_model.score_texts(docs, docs.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licences that documents state."""
    return licences(_table(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    pages = _table(spark, root, "pages").select("page_id", "url", main_text(F.col("html"), train_extractor()).alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth one."""
    return nearest_neighbours(_table(spark, root, "embeddings").select("vec_id", "embedding"))


def source_differences(spark: SparkSession, root: str) -> DataFrame:
    """Distances between the sources of each language, and the terms that set each source off."""
    return source_divergence(_table(spark, root, "documents"))


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words resemble the benchmark's."""
    return resample(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def similar_document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word sequences."""
    return similar_documents(_table(spark, root, "documents"))
