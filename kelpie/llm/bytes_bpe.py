"""Byte-level BPE encoding of texts of any length, and decoding.

Texts are cut into overlapping chunks that are pre-tokenized each for itself.
A chunk may begin inside a pre-token, so its first boundaries can be wrong; from
the first boundary that it shares with the chunk before it, both agree for
good.  The text is cut at these points and the pieces are encoded; their ids
end to end are the ids of the text.  A very long text is first cut into wide
chunks in the same way, so that several tasks share it.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kelpie.llm.text import text_slices

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK = 1 << 12
OVERLAP = 1 << 8
WIDE = 1 << 20  # characters that one task encodes at once


def load_encoding(path: str) -> tiktoken.Encoding:
    """The encoding of a file of base64 tokens and ranks."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def boundaries(chunk: str, last: bool) -> list[int]:
    """Where pre-tokens end after a character that is not white space.

    Only there does the split of either side not depend on the other.  Unless
    the chunk is the text's last, a pre-token that reaches its end is open.
    """
    ends = [m.end() for m in regex.finditer(PATTERN, chunk)]
    return [e for e in ends if not chunk[e - 1].isspace() and (last or e < len(chunk))]


def pieces(text: str, chunk: int, overlap: int) -> list[str]:
    """Cuts a text where the boundaries of neighbouring chunks meet."""
    cuts, tail = [0], set()
    for at in range(0, len(text), chunk) if len(text) > chunk else ():
        found = boundaries(text[at:at + chunk + overlap], at + chunk + overlap >= len(text))
        shared = tail.intersection(at + e for e in found if e <= overlap)
        if shared:
            cuts.append(min(shared))
        tail = {at + e for e in found if e >= chunk}
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]


def resync_points(docs: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """Start of each piece (doc, start) of the texts longer than a chunk.

    A chunk without a shared boundary in its overlap starts no piece: the
    piece before it goes on, as far as a pre-token without end needs.
    """
    chunks = docs.select("doc", F.char_length("text").alias("size"),
                         F.explode(F.sequence(F.lit(0), F.char_length("text") - 1, F.lit(chunk))).alias("at"), "text")
    chunks = chunks.select("doc", "at", (F.col("at") + chunk + overlap >= F.col("size")).alias("last"),
                           F.col("text").substr(F.col("at") + 1, F.lit(chunk + overlap)).alias("text"))

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            head, tail = [], []
            for at, last, text in zip(*(batch.column(c).to_pylist() for c in ("at", "last", "text"))):
                found = boundaries(text, last)
                head.append([at + e for e in found if e <= overlap])
                tail.append([at + e for e in found if e >= chunk])
            yield pa.record_batch([batch.column("doc"), batch.column("at"), pa.array(head, pa.list_(pa.int32())),
                                   pa.array(tail, pa.list_(pa.int32()))], names=["doc", "at", "head", "tail"])

    found = chunks.repartition("doc", "at").mapInArrow(edges, "doc string, at int, head array<int>, tail array<int>")
    before = F.lag("tail").over(Window.partitionBy("doc").orderBy("at"))
    shared = F.array_min(F.array_intersect("head", before))
    return found.select("doc", F.when(F.col("at") == 0, 0).otherwise(shared).alias("start")).where("start is not null")


def encode_texts(docs: DataFrame, ranks: str, packed: bool = False, chunk: int = CHUNK, overlap: int = OVERLAP,
                 wide: int = WIDE) -> DataFrame:
    """Ids of every text of ``docs`` (doc_id, text), and the text they decode to.

    Returns doc_id, ids (array<int>, or if ``packed`` one binary of
    little-endian 32-bit integers) and decoded (binary), one row per input row.
    A null text counts as empty and has no ids; repeated rows are encoded each
    for itself; an empty table gives an empty one.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ids_type = "binary" if packed else "array<int>"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks)
        for batch in text_slices(batches, limit=1 << 20):
            ids, decoded = [], []
            for text in batch.column("text").to_pylist():
                own = [i for piece in pieces(text, chunk, overlap) for i in encoding.encode_ordinary(piece)]
                decoded.append(encoding.decode_bytes(own))
                ids.append(np.array(own, "<i4"))
            ids = pa.array([x.tobytes() for x in ids], pa.binary()) if packed else pa.array(ids, pa.list_(pa.int32()))
            rest = [c for c in batch.schema.names if c != "text"]
            yield pa.record_batch([*(batch.column(c) for c in rest), ids, pa.array(decoded, pa.binary())],
                                  names=[*rest, "ids", "decoded"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    short = rows.where(F.char_length("text") <= wide).mapInArrow(
        encode, f"doc_id {id_type}, ids {ids_type}, decoded binary")

    long = rows.where(F.char_length("text") > wide).withColumn("doc", F.sha2("text", 256))
    texts = long.select("doc", "text").dropDuplicates(["doc"])
    starts = resync_points(texts, wide, overlap)
    following = F.lead("start").over(Window.partitionBy("doc").orderBy("start"))
    spans = starts.select("doc", "start", following.alias("stop"))
    parts = texts.join(spans, "doc").select("doc", "start", F.col("text").substr(
        F.col("start") + 1, F.coalesce("stop", F.char_length("text")) - F.col("start")).alias("text"))
    encoded = parts.repartition("doc", "start").mapInArrow(encode, f"doc string, start int, ids {ids_type}, decoded binary")

    def joined(binaries: str) -> Column:
        return F.unhex(F.array_join(F.transform(binaries, F.hex), ""))

    ordered = F.array_sort(F.collect_list(F.struct("start", "ids", "decoded")))
    whole = encoded.groupBy("doc").agg(ordered.alias("parts")).select(
        "doc", (joined("parts.ids") if packed else F.flatten("parts.ids")).alias("ids"),
        joined("parts.decoded").alias("decoded"))
    return short.unionByName(long.select("doc_id", "doc").join(whole, "doc").drop("doc"))
