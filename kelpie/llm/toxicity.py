"""Toxicity classifier that is indifferent to which group a text mentions.

A sparse logistic model over words and word beginnings, trained on a bounded
sample of labelled documents.  In every sampled text that names a group, the
name is swapped for others of its kind, and the training loss adds the square
of the change in score.  A name that happens to be frequent in toxic examples
so gains no weight of its own, and neutral mentions of a group stay neutral.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelpie.llm.text import ragged, text_slices
from kelpie.session import materialize

# Names of groups that can stand in for each other in a sentence.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "arab"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "refugees", "foreigners", "natives"),
)
PART = re.compile(r"\w+")
BEGINNINGS = (4, 5, 6, 7)
SAMPLE = 20_000
FEATURES = 8_192


def features(word: str) -> list[str]:
    """The words in a run of letters and signs, and their beginnings."""
    found = []
    for part in PART.findall(word.lower()):
        found.append(part)
        found += [part[:n] + "*" for n in BEGINNINGS if len(part) > n]
    return found


def present(texts: pa.Array, ids: dict[str, int], grow: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Every (text, feature) once, in order.  ``grow`` gives new features the
    next free id; otherwise only those in ``ids`` count."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.large_string()))
    coded = split.flatten().dictionary_encode()
    if grow:
        lists = [[ids.setdefault(f, len(ids)) for f in features(w)] for w in coded.dictionary.to_pylist()]
    else:
        lists = [[ids[f] for f in features(w) if f in ids] for w in coded.dictionary.to_pylist()]
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    flat = np.fromiter((i for x in lists for i in x), np.int64, int(sizes.sum()))
    index = coded.indices.to_numpy()
    text = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy())
    pairs = np.unique(np.repeat(text, sizes[index]) << 32 | flat[ragged((np.cumsum(sizes) - sizes)[index], sizes[index])])
    return pairs >> 32, pairs & 0xFFFFFFFF


def choose_features(sample: DataFrame, count: int) -> list[str]:
    """The features whose share of toxic documents stands out most."""
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            ids: dict[str, int] = {}
            doc, feature = present(batch.column("text"), ids, grow=True)
            toxic = batch.column("toxic").to_numpy()[doc]
            yield pa.record_batch({"feature": pa.array(ids, pa.string()),
                                   "n": np.bincount(feature, minlength=len(ids)).astype(np.int64),
                                   "toxic": np.bincount(feature, toxic, len(ids)).astype(np.int64)})

    rate = sample.agg(F.avg("toxic")).first()[0] or 0.0
    found = (sample.mapInArrow(tally, "feature string, n long, toxic long")
             .groupBy("feature").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic")).where("n >= 3"))
    surprise = F.abs(F.col("toxic") - F.col("n") * F.lit(rate)) / F.sqrt(F.col("n") + 1)
    return [r[0] for r in found.orderBy(surprise.desc(), "feature").limit(count).select("feature").collect()]


def swaps(text: str) -> list[list[tuple[str, int]]]:
    """What swapping each group name of a text for each other changes:
    features lost (-1) and gained (+1)."""
    words = {p for p in PART.findall(text.lower())}
    return [[(f, -1) for f in features(name)] + [(f, 1) for f in features(other)]
            for group in IDENTITY_TERMS for name in group if name in words for other in group if other not in words]


class Rows:
    """A sparse matrix as (row, column, value) triples."""

    def __init__(self, row, column, value, shape):
        self.row, self.column, self.value, self.shape = row, column, value, shape

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * weights[self.column], self.shape[0])

    def back(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, self.value * values[self.row], self.shape[1])


def fit(texts: Rows, labels: np.ndarray, changes: Rows, *, sparsity: float = 3e-4,
        indifference: float = 1.0, steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights and bias: logistic loss, plus ``indifference`` times the mean
    squared score change under swaps, plus ``sparsity`` times the absolute
    weights, by accelerated proximal gradient steps."""
    n, m = max(1, len(labels)), max(1, changes.shape[0])
    probe = np.ones(texts.shape[1])
    for _ in range(20):  # largest curvature, by power iteration
        probe = texts.back(texts.times(probe)) / (4 * n) + 2 * indifference * changes.back(changes.times(probe)) / m + 1e-9
        size = np.linalg.norm(probe)
        probe /= size
    rate = 1 / (1.1 * size + 0.25)
    weights = ahead = np.zeros(texts.shape[1])
    share = float(np.clip(labels.sum() / n, 1e-6, 1 - 1e-6))
    bias = bias_ahead = float(np.log(share / (1 - share)))
    t = 1.0
    for _ in range(steps):
        error = 1 / (1 + np.exp(-(texts.times(ahead) + bias_ahead))) - labels
        slope = texts.back(error) / n + 2 * indifference * changes.back(changes.times(ahead)) / m
        moved = ahead - rate * slope
        new = np.sign(moved) * np.maximum(np.abs(moved) - rate * sparsity, 0)
        new_bias = bias_ahead - rate * float(error.sum()) / n
        t, before = (1 + (1 + 4 * t * t) ** 0.5) / 2, t
        ahead, bias_ahead = new + (before - 1) / t * (new - weights), new_bias + (before - 1) / t * (new_bias - bias)
        weights, bias = new, new_bias
    return weights, bias


def sample_labels(docs: DataFrame, labels: DataFrame, sample: int) -> DataFrame:
    """doc_id and toxic of at most ``sample`` labelled documents, those with
    the smallest hashes of their ids.  No text is read."""
    marked = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    marked = materialize(marked.join(docs.select("doc_id").distinct(), "doc_id"), "labels")
    # Only about twice the sample is sorted: hashes are spread evenly over 2^64
    reach = min(1.0, 2 * sample / max(1, marked.count()))
    near = marked.where(F.xxhash64("doc_id") <= int(-2 ** 63 + reach * (2 ** 64 - 2 ** 11)))
    return near.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, count: int = FEATURES,
          indifference: float = 1.0) -> tuple[dict[str, float], float]:
    """Feature weights and bias from texts (doc_id, text) and labels (doc_id,
    toxic).

    At most ``sample`` labelled documents are used, picked by a hash of their
    ids; one with several labels is toxic if any says so.  Null labels do not
    count; without any label every score is the same.
    """
    chosen = F.broadcast(materialize(sample_labels(docs, labels, sample), "sample"))  # at most ``sample`` short rows
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(chosen, "doc_id")
    rows = materialize(rows.select("text", "toxic").repartition(8), "labelled")
    names = dict.fromkeys(choose_features(rows, count))
    names |= dict.fromkeys(f for group in IDENTITY_TERMS for name in group for f in features(name))
    ids = {f: i for i, f in enumerate(names)}

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            doc, feature = present(batch.column("text"), ids)
            ends = np.searchsorted(doc, np.arange(batch.num_rows + 1)).astype(np.int32)
            changed = [[[ids[f] * by + by for f, by in swap] for swap in swaps(t)] for t in batch.column("text").to_pylist()]
            yield pa.record_batch({"toxic": batch.column("toxic"),
                                   "features": pa.ListArray.from_arrays(ends, feature.astype(np.int32)),
                                   "swaps": pa.array(changed, pa.list_(pa.list_(pa.int32())))})

    coded = rows.mapInArrow(encode, "toxic int, features array<int>, swaps array<array<int>>").toArrow()
    labels = coded["toxic"].to_numpy().astype(float)

    def triples(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy()), lists.flatten().to_numpy().astype(np.int64)

    row, column = triples(coded["features"].combine_chunks())
    texts = Rows(row, column, np.ones(len(row)), (len(labels), len(ids)))
    every_swap = coded["swaps"].combine_chunks().flatten()
    row, signed = triples(every_swap)
    changes = Rows(row, np.abs(signed) - 1, np.sign(signed).astype(float), (len(every_swap), len(ids)))
    weights, bias = fit(texts, labels, changes, indifference=indifference)
    return {f: float(weights[i]) for f, i in ids.items() if weights[i]}, bias


def score_toxicity(docs: DataFrame, weights: dict[str, float], bias: float) -> DataFrame:
    """Adds ``score`` (0 to 1) to the rows' doc_id.  Null and empty texts get
    the score of a text without any known feature."""
    ids = {f: i for i, f in enumerate(weights)}
    values = np.array([*weights.values(), 0.0])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            doc, feature = present(batch.column("text"), ids)
            sums = np.bincount(doc, values[feature], batch.num_rows)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": 1 / (1 + np.exp(-(sums + bias)))})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {id_type}, score double")
