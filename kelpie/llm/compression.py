"""Scores documents by the code length of a pretrained byte-context model.

Prediction by partial matching: a trie holds the bytes that followed each
context of up to ``ORDER`` bytes in the training documents.  A byte is
predicted by the longest known context; if the context never saw it, the model
escapes to the next shorter one, where all bytes that the longer context knows
are excluded.  The chance of an escape is the context's share of distinct
followers (q / (n + q) for n followers, q of them distinct).

The trie grows with the corpus, so no process holds it whole.  What a byte
costs depends on it and the ``ORDER`` bytes before it alone.  The contexts that
end in the same ``SHARED`` bytes are one shard of the trie, in which all their
strings are scored once; the contexts below that are few and every task has
them.  Documents then look up their strings: the frequent ones in a table of
bounded size, all others in a join.

Beside the model, every document gets a word-frequency baseline with add-half
smoothing, whose counts are looked up in the same two ways.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kelpie.llm.text import text_slices
from kelpie.session import materialize

ORDER = 5
SHARED = 3  # at most 2^24 strings of this many bytes, and as many in a shard
END = b"\n"
FREQUENT_GRAMS = 1 << 20
FREQUENT_WORDS = 1 << 18
MAX_WORD_BYTES = 32


def text_words(text: str | None) -> list[bytes]:
    """Words of a text, A-Z in lower case."""
    return (text or "").encode().lower().split()


def byte_grams(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the texts with the ``ORDER`` bytes before it, as one
    integer, and the number of bytes of each text.

    Words are joined by one space.  An end mark closes each text, and
    ``ORDER`` of them are the context of its first byte.
    """
    parts = [END * ORDER + b" ".join(words) + END for words in texts]
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    stream = np.frombuffer(b"".join(parts), np.uint8)
    grams = np.zeros(max(0, len(stream) - ORDER), np.int64)
    for i in range(ORDER + 1):
        grams = grams << 8 | stream[i:i + len(grams)]
    real = np.ones(len(stream), bool)
    real[((np.cumsum(sizes) - sizes)[:, None] + np.arange(ORDER)).ravel()] = False
    return grams[real[ORDER:]], sizes - ORDER


def tail(grams: np.ndarray, size: int) -> np.ndarray:
    """The last ``size`` bytes of each string."""
    return grams & (1 << 8 * size) - 1


def look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The value of each wanted key, 0 where it is not among the sorted keys."""
    if not len(keys):
        return np.zeros(len(wanted))
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0)


def _log(x: np.ndarray) -> np.ndarray:
    return np.log10(x, out=np.zeros(len(x)), where=x > 0)


@dataclass
class Contexts:
    """The trie's contexts of one length, and the bytes that followed them."""

    strings: np.ndarray  # context and follower
    counts: np.ndarray
    contexts: np.ndarray
    n: np.ndarray  # followers of each context
    q: np.ndarray  # distinct ones
    rest_n: np.ndarray  # the same of the context one byte shorter, without
    rest_q: np.ndarray  # the bytes that this context knows

    @classmethod
    def build(cls, grams: np.ndarray, counts: np.ndarray, length: int, shorter: Contexts | None) -> Contexts:
        strings, at = np.unique(tail(grams, length + 1), return_inverse=True)
        counts = np.bincount(at, counts, len(strings))
        contexts, at = np.unique(strings >> 8, return_inverse=True)
        n, q = np.bincount(at, counts, len(contexts)), np.bincount(at, minlength=len(contexts))
        rest_n, rest_q = 0 * n, 0 * q
        if shorter:
            suffix = tail(contexts, length - 1)
            known = look_up(shorter.strings, shorter.counts, tail(strings, length))
            rest_n = look_up(shorter.contexts, shorter.n, suffix) - np.bincount(at, known, len(contexts))
            rest_q = look_up(shorter.contexts, shorter.q, suffix) - q
        return cls(strings, counts, contexts, n, q, rest_n, rest_q)


def build_trie(grams: np.ndarray, counts: np.ndarray, lower: Sequence[Contexts] = (), order: int = ORDER) -> list[Contexts]:
    """Contexts of 0 to ``order`` bytes from counted strings; ``lower`` has the
    shorter ones if they are known already."""
    trie = list(lower)
    for length in range(len(trie), order + 1):
        trie.append(Contexts.build(grams, counts, length, trie[-1] if trie else None))
    return trie


def byte_scores(trie: list[Contexts], grams: np.ndarray) -> np.ndarray:
    """log10 probability of each string's last byte after the others."""
    score = below = np.full(len(grams), -math.log10(max(1, 256 - len(trie[0].strings))))
    before = np.zeros(len(grams))
    for length, level in enumerate(trie):
        context = tail(grams, length + 1) >> 8
        n, q, rest_n, rest_q = (look_up(level.contexts, x, context) for x in (level.n, level.q, level.rest_n, level.rest_q))
        if length:  # by shorter contexts, without the bytes that this one knows
            below = np.where(before > 0, _log(before), _log(rest_q) + below) - _log(rest_n + rest_q)
        before = look_up(level.strings, level.counts, tail(grams, length + 1))
        seen = np.where(before > 0, _log(before), _log(q) + below) - _log(n + q)
        score = np.where(n > 0, seen, score)
    return score


def corpus_counts(docs: DataFrame) -> DataFrame:
    """Strings and words of all documents (text, held_out).

    Rows have a ``word`` or a ``gram`` (neither: ends of documents), ``n``, how
    often the training documents have it, and ``seen``, how often all have it.
    Words of held-out documents are left out.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = [text_words(t) for t in batch.column("text").to_pylist()]
            training = ~batch.column("held_out").to_numpy(zero_copy_only=False)
            words = Counter(w for words, t in zip(texts, training) if t for w in words)
            grams, sizes = byte_grams(texts)
            grams, seen = np.unique(grams << 1 | np.repeat(training, sizes), return_counts=True)
            others = len(words) + 1
            times = np.concatenate([np.fromiter(words.values(), np.int64, len(words)), [training.sum()], seen])
            yield pa.record_batch({
                "word": pa.array([*words, *[None] * (len(grams) + 1)], pa.binary()),
                "gram": pa.array(np.concatenate([np.zeros(others, np.int64), grams >> 1]), mask=np.arange(len(times)) < others),
                "n": times * np.concatenate([np.ones(others, np.int64), grams & 1]), "seen": times})

    rows = docs.select("text", "held_out").mapInArrow(count, "word binary, gram long, n long, seen long")
    return rows.groupBy("word", "gram").agg(F.sum("n").alias("n"), F.sum("seen").alias("seen"))


def scored_grams(grams: DataFrame) -> DataFrame:
    """Adds ``value``, the log10 probability of the last byte, to every gram."""
    short = grams.where("n > 0").groupBy(F.col("gram").bitwiseAND((1 << 8 * SHARED) - 1).alias("gram")).agg(F.sum("n").alias("n")).toArrow()
    lower = grams.sparkSession.sparkContext.broadcast(
        build_trie(short["gram"].to_numpy(), short["n"].to_numpy(), order=SHARED - 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def scored() -> pa.RecordBatch:
            gram, n, seen = (np.concatenate(x) for x in zip(*waiting))
            known = n > 0
            value = byte_scores(build_trie(gram[known], n[known], lower.value), gram)
            return pa.record_batch({"gram": gram, "seen": seen, "value": value})

        waiting, last = [], None
        for batch in batches:
            shard, *columns = (batch.column(c).to_numpy() for c in ("shard", "gram", "n", "seen"))
            if not len(shard):
                continue
            if last is not None and shard[-1] != last:  # all shards but the newest are complete
                cut = np.searchsorted(shard, shard[-1])
                waiting.append([c[:cut] for c in columns])
                yield scored()
                waiting, columns = [], [c[cut:] for c in columns]
            waiting.append(columns)
            last = shard[-1]
        if waiting:
            yield scored()

    shard = F.shiftright("gram", 8).bitwiseAND((1 << 8 * SHARED) - 1)
    return (grams.select("gram", "n", "seen", shard.alias("shard")).repartition("shard").sortWithinPartitions("shard")
            .mapInArrow(score, "gram long, seen long, value double"))


def most_frequent(rows: DataFrame, most: int) -> DataFrame:
    """The rows with the highest ``seen``, ``most`` of them or somewhat fewer:
    counts that differ by less than a tenth stay together."""
    size = F.floor(8 * F.log2("seen"))
    least, total = math.inf, 0
    for r in sorted(rows.groupBy(size.alias("size")).count().collect(), reverse=True):
        total += r["count"]
        if total > most:
            break
        least = r["size"]
    return rows.where(size >= F.lit(float(least)))


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Scores every document (doc_id, text) with a model of those for which
    the condition ``held_out`` is not true.

    Returns doc_id, held_out, n_tokens, n_known (tokens that the training
    documents have), train_tokens, base_score (word frequencies) and score
    (the context model), both log10 probabilities of the words and the end of
    the text.  Case of A-Z and the kind and amount of white space do not
    count.  A null or empty text is an end alone; repeated rows count and are
    scored each for itself; an empty table gives no rows.
    """
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    counts = materialize(corpus_counts(docs), "counts")
    words = counts.where("gram is null and n > 0")
    n_all, n_distinct, ends = words.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("n"), F.coalesce(F.sum(F.when(F.col("word").isNull(), F.col("n"))), F.lit(0))).first()
    total = n_all + 0.5 * (n_distinct + 1)
    words = words.where("word is not null").select("word", "seen", F.log10((F.col("n") + 0.5) / F.lit(total)).alias("value"))
    grams = materialize(scored_grams(counts.where("gram is not null")), "grams")

    top_words = most_frequent(words.where(f"length(word) <= {MAX_WORD_BYTES}"), FREQUENT_WORDS).select("word", "value").toArrow()
    top_grams = most_frequent(grams, FREQUENT_GRAMS).select("gram", "value").toArrow().sort_by("gram")
    shared = docs.sparkSession.sparkContext.broadcast((
        dict(zip(top_words["word"].to_pylist(), top_words["value"].to_pylist())),
        top_grams["gram"].to_numpy(), top_grams["value"].to_numpy()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_values, keys, values = shared.value
        for batch in text_slices(batches, limit=1 << 21):
            texts = [text_words(t) for t in batch.column("text").to_pylist()]
            found = [[word_values.get(w) for w in words] for words in texts]
            grams, sizes = byte_grams(texts)
            logs = look_up(keys, values, grams)  # below 0 for every known string
            rare, text = np.flatnonzero(logs == 0), np.repeat(np.arange(len(texts)), sizes)
            ends = np.searchsorted(text[rare], np.arange(len(texts) + 1)).astype(np.int32)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "held_out": batch.column("held_out"),
                "n_tokens": pa.array([len(w) + 1 for w in texts], pa.int64()),
                "base": pa.array([math.fsum(v for v in known if v is not None) for known in found], pa.float64()),
                "score": np.bincount(text, logs, len(texts)),
                "words": pa.array([[w for w, v in zip(words, known) if v is None] for words, known in zip(texts, found)], pa.list_(pa.binary())),
                "grams": pa.ListArray.from_arrays(ends, grams[rare])})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    scored = materialize(docs.mapInArrow(
        score, f"doc_id {id_type}, held_out boolean, n_tokens long, base double, score double, words array<binary>, grams array<long>")
        .withColumn("row", F.monotonically_increasing_id()), "scores")

    def looked_up(kind: str, table: DataFrame, name: str) -> DataFrame:
        """Per row: the sum of the values of its rare units, and how many have none."""
        units = scored.select("row", F.explode(kind + "s").alias(kind)).groupBy("row", kind).agg(F.count(F.lit(1)).alias("times"))
        return units.join(table.select(kind, "value"), kind, "left").groupBy("row").agg(
            F.sum(F.col("times") * F.coalesce("value", F.lit(unknown))).alias(name),
            F.sum(F.when(F.col("value").isNull(), F.col("times")).otherwise(0)).alias(name + "_unknown"))

    unknown, end_value = (math.log10((n + 0.5) / total) for n in (0, ends))
    return scored.join(looked_up("word", words, "more_base"), "row", "left").join(looked_up("gram", grams, "more_score"), "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_tokens") - F.coalesce("more_base_unknown", F.lit(0)) - F.lit(int(ends == 0))).alias("n_known"),
        F.lit(int(n_all)).alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", F.lit(0.0)) + F.lit(end_value)).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"))
