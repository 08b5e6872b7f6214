"""Prepares a document table for training: from raw documents to packed tokens.

Each stage gets the documents that the one before it kept, written as Parquet
in between, so a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelpie.llm.line_dedup import remove_repeated_lines
from kelpie.llm.near_dedup import near_duplicates
from kelpie.llm.packing import pack_documents
from kelpie.llm.quality import judge_documents
from kelpie.llm.queries import tokenizer_file
from kelpie.llm.repeated_spans import remove_repeated_spans
from kelpie.operators.scan import assign_ids, ordered_scan
from kelpie.session import materialize
from kelpie.sources.tables import read_table


def _with_text_of(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The columns of ``docs``, with the length of the changed text."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(*docs.columns)


def _with_own_ids(docs: DataFrame) -> DataFrame:
    """Gives every different row a doc_id of its own, since all stages tell
    documents apart by it.

    Of rows that are equal in all columns one stays.  Where different rows
    share an id one keeps it; the others, and rows without an id, are numbered
    from the highest known id on.  Only such rows are moved.
    """
    shared = materialize(docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").select(
        F.struct("doc_id").alias("_shared")), "shared-ids")
    if shared.isEmpty():
        return docs
    keyed = docs.withColumn("_shared", F.struct("doc_id"))  # unlike an id, never null
    rows = keyed.join(shared, "_shared", "left_semi").drop("_shared").distinct()
    rows = materialize(rows.withColumn("_row", F.monotonically_increasing_id()), "shared-rows")
    places = ordered_scan(rows.select("doc_id", "_row"), ["doc_id"], ["_row"], number="_place")
    others = places.where("doc_id is null or _place > 1").select("_row")
    highest = docs.agg(F.coalesce(F.max("doc_id"), F.lit(0))).first()[0]
    named = assign_ids(materialize(others, "unnamed"), ["_row"], "_id", start=highest)
    renamed = rows.join(named, "_row", "left").withColumn("doc_id", F.coalesce("_id", "doc_id"))
    return keyed.join(shared, "_shared", "left_anti").select(*docs.columns).unionByName(
        materialize(renamed.select(*docs.columns), "named"))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the base rule and the certified cutoffs.  A row that
    is there twice counts once; documents without an id of their own get one."""
    docs = _with_own_ids(docs)
    verdicts = judge_documents(docs, read_table(spark, sf_dir, "labels"))
    return docs.join(verdicts.where("kept").select("doc_id"), "doc_id", "left_semi")


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each longer line stays in one document only."""
    return _with_text_of(docs, remove_repeated_lines(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    groups = near_duplicates(docs, size=5, percent=80)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of 50 words that occur elsewhere too."""
    return _with_text_of(docs, remove_repeated_spans(docs, window=50))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of 2,048 ids, one row per piece of a document."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("substring dedup", substring_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
