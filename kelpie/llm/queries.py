"""Corpus queries: each applies one operator to its whole table and returns
compact results (counts, spans, digests) that can be compared across runs."""

from __future__ import annotations

import os
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kelpie.llm import (
    bytes_bpe, compression, line_dedup, mixing, near_dedup, packing, quality, repeated_spans, token_alignment,
    top_products, toxicity, whitening)
from kelpie.session import materialize
from kelpie.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _id_bytes(ids: pa.Array):
    """Each list of ids as little-endian 32-bit integers."""
    values = memoryview(ids.flatten().to_numpy().astype("<u4")).cast("B")
    end = 0
    for size in ids.value_lengths().to_pylist():
        start, end = end, end + 4 * size
        yield values[start:end]


@F.arrow_udf(T.LongType())
def ids_crc32(ids: pa.Array) -> pa.Array:
    return pa.array(map(zlib.crc32, _id_bytes(ids)), pa.int64())


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into windows of 2,048 tokens, one row per piece."""
    docs = read_table(spark, tables_dir, "documents")
    packed = packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), window=2048, end_id=1)
    return packed.select("doc_id", "start", "length", ids_crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document and the bytes they decode to, as digests."""
    docs = read_table(spark, tables_dir, "documents")
    encoded = bytes_bpe.encode_texts(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"), packed=True)
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def compression_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code length of every document under a context model that has not seen
    a fifth of them, beside a word-frequency baseline."""
    docs = read_table(spark, tables_dir, "documents")
    return compression.score_documents(docs, F.crc32(F.col("doc_id").cast("string")) % 5 == 1)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned without the labels of a fifth of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic").where(~held_out)
    weights, bias = toxicity.train(docs, labels)
    return toxicity.score_toxicity(docs, weights, bias).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def _scaled(x: Column) -> Column:
    """Whole 256ths, null where the component is not a finite number."""
    finite = ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.when(finite, F.floor(256 * x.cast("double")).cast("double"))


def nearest_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector with all others."""
    rows = read_table(spark, tables_dir, "embeddings").select(
        "vec_id", F.transform("embedding", _scaled).alias("vector"))
    return top_products.largest_products(rows, F.col("vec_id") % 50 == 0, k=5)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every document, with cutoffs certified on
    the labelled ones."""
    return quality.judge_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without its passages of 35 words that occur elsewhere, as digests."""
    kept = repeated_spans.remove_repeated_spans(read_table(spark, tables_dir, "documents"), window=35, spacing=False)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def documents_without_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that an earlier one holds too, as digests."""
    kept = line_dedup.remove_repeated_lines(read_table(spark, tables_dir, "documents"), least=10)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates of every document, by runs of two words."""
    groups = near_dedup.near_duplicates(read_table(spark, tables_dir, "documents"), size=2, percent=80)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of the sources by the weights 5, 2 and 1 takes of every document."""
    return mixing.mix_sources(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings in whole 64ths on their 16 leading components, whitened.
    Entries that are not finite, or too large for a long, exclude their row."""
    def whole(x: Column) -> Column:
        finite = ~F.isnan(x) & (F.abs(x) < 2.0 ** 56)
        return F.when(finite, F.floor(64 * x.cast("double")) + 1_000_000)

    rows = read_table(spark, tables_dir, "embeddings").select(
        F.col("vec_id").alias("id"), F.transform("embedding", whole).alias("vector"))
    return whitening.whiten(rows, components=16).withColumnRenamed("id", "vec_id")


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary align in every document."""
    docs = read_table(spark, tables_dir, "documents")
    aligned = token_alignment.align_tokens(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") == 0, "").otherwise(F.sha2("groups", 256))
    stored = materialize(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned")
    return token_alignment.weigh_links(stored).select(
        "doc_id", "n_a", "n_b", "n_groups", F.size("links").cast("long").alias("n_links"), "n_best", "count_sum",
        "groups_sha256")
