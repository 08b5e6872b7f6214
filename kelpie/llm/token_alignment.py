"""Aligns the tokens that two vocabularies cut the same text into.

Both token lists cover the same bytes, so the places where tokens of both end
cut them into groups: the smallest runs of tokens that stand for the same
bytes.  The places are found by intersecting the two lists of token ends.

No token of either vocabulary reaches over the end of a word into a following
space, so texts are cut there and each distinct piece is aligned once a batch.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from kelpie.llm.bytes_bpe import PATTERN
from kelpie.llm.text import SPACE, flat_bytes, ragged, text_slices
from kelpie.llm.word_tokens import byte_of_symbol

# White space outside ASCII: U+0085, U+00A0; U+1680, U+2000 to U+200A, U+2028,
# U+2029, U+202F, U+205F and U+3000, as the numbers that their bytes make.
WIDE_SPACES = np.array([int.from_bytes(chr(c).encode(), "big") for c in (
    0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)])
BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>")


def lower_bounds(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """For each of the rising ``values``, how many entries of the rising
    ``table`` are below it.

    Each search gallops from the place of a value to its left: steps double
    until they pass the value, then the last step is halved.  All values of one
    stride are searched at once, wide strides first.
    """
    found = np.zeros(len(values), np.int64)
    guarded = np.append(table, np.iinfo(np.int64).max)
    last = len(table)

    def search(at: np.ndarray, low: np.ndarray) -> None:
        wanted, step = values[at], np.ones(len(at), np.int64)
        while (short := guarded[np.minimum(low + step, last)] < wanted).any():
            step[short] *= 2
        low, high = low + step // 2, np.minimum(low + step, last)
        while (low < high).any():
            middle = (low + high) // 2
            below = guarded[middle] < wanted
            low, high = np.where(below & (low < high), middle + 1, low), np.where(below, high, middle)
        found[at] = low

    if len(values):
        search(np.zeros(1, np.int64), np.zeros(1, np.int64))
    stride = 1 << len(values).bit_length()
    while stride:
        at = np.arange(stride, len(values), 2 * stride)
        search(at, found[at - stride])
        stride //= 2
    return found


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the values that two rising lists share stand in each of them.
    The shorter list drives the search in the longer one."""
    if len(a) > len(b):
        in_b, in_a = common_ends(b, a)
        return in_a, in_b
    place = lower_bounds(a, b)
    shared = np.flatnonzero(np.append(b, -1)[place] == a)
    return shared, place[shared]


def _joined(strings: pa.Array, counts: np.ndarray, separator: str) -> pa.Array:
    """Joins runs of ``counts`` strings each."""
    ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(ends, strings), separator)


class Aligner:
    """Encodes and aligns texts with a space before them under a byte-level
    vocabulary (A) and one of pieces with byte fallback (B)."""

    def __init__(self, path_a: str, path_b: str):
        with open(path_a, encoding="utf-8") as file:
            spec = json.load(file)
        of, special = byte_of_symbol(), {t["content"] for t in spec["added_tokens"]}
        vocab = {bytes(of[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        merged = [vocab[bytes(of[c] for c in "".join(m if isinstance(m, list) else m.split(" ")))] for m in spec["model"]["merges"]]
        if any(a >= b for a, b in zip(merged, merged[1:])):
            raise ValueError("ids don't follow the order of the merges")
        self.a = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=vocab, special_tokens={})
        self.b = SentencePieceProcessor(model_file=path_b)
        self.bytes_a = [b""] * (max(vocab.values()) + 1)
        for token, i in vocab.items():
            self.bytes_a[i] = token
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any(re.search("[^▁]▁", p) for p in pieces):
            raise ValueError("a piece reaches over a word's end into the next space")
        self.bytes_b = [bytes([int(m[1], 16)]) if (m := BYTE_PIECE.fullmatch(p)) else p.replace("▁", " ").encode()
                        for p in pieces]
        self.lengths_a, self.lengths_b = (np.array([*map(len, of)]) for of in (self.bytes_a, self.bytes_b))
        self.space = self.b.piece_to_id("▁")

    def encode(self, pieces: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of pieces that begin with a space; no ids at all where the
        tokens don't stand for the piece's bytes."""
        ids_a = [*map(self.a.encode_ordinary, pieces)]
        ids_b = self.b.encode([p[1:] for p in pieces], num_threads=1)
        for i, piece in enumerate(pieces):
            if piece == " ":
                ids_b[i] = [self.space]
            raw = piece.encode()
            if (b"".join([self.bytes_b[t] for t in ids_b[i]]) != raw
                    or b"".join([self.bytes_a[t] for t in ids_a[i]]) != raw):
                ids_a[i] = ids_b[i] = []
        return ids_a, ids_b

    def align(self, texts: pa.Array) -> dict[str, pa.Array]:
        """n_a, n_b, n_groups, groups and links of each text."""
        texts = pc.fill_null(texts, "").cast(pa.string())
        data, offsets = flat_bytes(pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")))
        begins = np.zeros(len(data) + 1, bool)
        begins[offsets] = begins[_word_ends(data)] = True
        starts = np.flatnonzero(begins[:-1])
        rows = np.searchsorted(offsets, starts, side="right") - 1
        coded = pa.LargeStringArray.from_buffers(
            len(starts), pa.py_buffer(np.append(starts, len(data)).astype(np.int64)), pa.py_buffer(data)).dictionary_encode()
        index = coded.indices.to_numpy()
        ids_a, ids_b = self.encode(coded.dictionary.to_pylist())

        count_a, count_b = (np.fromiter(map(len, ids), np.int64, len(ids)) for ids in (ids_a, ids_b))
        flat_a, flat_b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (ids_a, ids_b))
        in_a, in_b = common_ends(np.cumsum(self.lengths_a[flat_a]), np.cumsum(self.lengths_b[flat_b]))
        sides = [_joined(pa.array(flat).cast(pa.string()), np.diff(places, prepend=-1), ",")
                 for flat, places in ((flat_a, in_a), (flat_b, in_b))]
        count_groups = np.diff(np.searchsorted(in_a, np.cumsum(count_a)), prepend=0)
        groups = _joined(pc.binary_join_element_wise(*sides, "|"), count_groups, ";")
        links = flat_a[in_a] << 32 | flat_b[in_b]

        broken = np.bincount(rows, count_a[index] == 0, len(texts)) > 0
        rows, index = rows[~broken[rows]], index[~broken[rows]]
        found = {name: pa.array(np.bincount(rows, count[index], len(texts)).astype(np.int64))
                 for name, count in (("n_a", count_a), ("n_b", count_b), ("n_groups", count_groups))}
        found["groups"] = _joined(groups.take(pa.array(index)), np.bincount(rows, minlength=len(texts)), ";")
        ends = np.append(0, np.cumsum(found["n_groups"].to_numpy())).astype(np.int32)
        own = ragged((np.cumsum(count_groups) - count_groups)[index], count_groups[index])
        found["links"] = pa.ListArray.from_arrays(ends, links[own])
        return found


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Spaces that follow a character other than white space."""
    at = np.flatnonzero((data[1:] == 32) & ~SPACE[data[:-1]]) + 1
    wide = data[at - 1] > 127
    last = sum(data[np.maximum(at[wide] - k, 0)].astype(np.int64) << 8 * (k - 1) for k in (1, 2, 3))
    wide[wide] = np.isin(last, WIDE_SPACES) | np.isin(last & 0xFFFF, WIDE_SPACES)
    return at[~wide]


def align_tokens(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Aligns the tokens of every text of ``docs`` (doc_id, text), put after a
    space, under a byte-level vocabulary file and a piece model.

    Returns, one row per input row: doc_id; n_a and n_b, the numbers of tokens;
    n_groups; groups, as text ``a1,a2|b1;a3|b2,b3`` of token ids; and links,
    one for each group: the ids of the two tokens that end together, as
    a * 2^32 + b.  Null and empty texts have no tokens, and neither have those
    whose tokens don't stand for all of their bytes.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(path_a, path_b)
        for batch in text_slices(batches, limit=1 << 20):
            yield pa.record_batch({"doc_id": batch.column("doc_id"), **aligner.align(batch.column("text"))})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        align, f"doc_id {id_type}, n_a long, n_b long, n_groups long, groups string, links array<long>")


def weigh_links(aligned: DataFrame) -> DataFrame:
    """Adds to rows with ``links`` how usual these are in the whole table:
    n_best, the links that are their B token's most frequent, and count_sum,
    the sum of all links' counts.

    Two tokens that end together are one the end of the other.  There are thus
    no more different links than the tokens of both vocabularies have bytes,
    however large the table, and their counts fit in every task.
    """
    counts = (aligned.select(F.explode("links").alias("link")).groupBy("link").count().orderBy("link").toArrow())
    links, n = counts["link"].to_numpy(), counts["count"].to_numpy()
    most = np.zeros(int((links & 0xFFFFFFFF).max(initial=0)) + 1, np.int64)
    np.maximum.at(most, links & 0xFFFFFFFF, n)
    best = n == most[links & 0xFFFFFFFF]
    rest = [c for c in aligned.columns if c not in ("n_best", "count_sum")]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("links")
            ends = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)))
            place = np.searchsorted(links, lists.flatten().to_numpy())
            sums = [np.append(0, np.cumsum(x[place]))[ends] for x in (best.astype(np.int64), n)]
            yield pa.record_batch([*(batch.column(c) for c in rest), *map(pa.array, map(np.diff, sums))],
                                  names=[*rest, "n_best", "count_sum"])

    schema = aligned.select(*rest).schema.add("n_best", "long").add("count_sum", "long")
    return aligned.select(*rest).mapInArrow(weigh, schema)
