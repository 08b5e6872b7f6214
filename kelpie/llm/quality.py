"""Quality rules whose cutoffs come with a guarantee.

Each rule is a share that is high in junk (signs, repeated lines, repeated
words).  How high is too high is decided on labelled documents, for each
stratum (language) on its own: a cutoff is certified if the exact binomial
probability of seeing so few good documents rejected, were the true rate of
false rejection above ``risk``, stays below ``error`` divided by the number of
strata and rules.  The cutoffs of a rule share that error, as they are tested in
a fixed sequence, from the loosest down to the first that fails.  Of the
certified cutoffs, the one that rejects most of the bad documents is used; a
stratum with too few labels gets none.

Everything is Spark SQL, evaluated inside each document's own row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kelpie.session import materialize

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 5
RULES = {
    "symbols": "try_divide(n_symbols, word_chars)",
    "repeated_lines": "try_divide(n_dup_lines, n_words)",
    "repeated_words": "try_divide(n_repeat_words, n_words)",
}
CUTOFFS = [0.001, 0.002, 0.005, 0.01, 0.02, 0.03, 0.05, 0.07, 0.1, 0.15, 0.2, 0.3, 0.5]
MAX_STRATA = 1_000


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows that occur twice or more, from the windows'
    hashes in order."""
    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def covered(p: Column) -> Column:
        twice = F.filter(p, lambda x, j: (x.h == F.get(p, j - 1).h) | (x.h == F.get(p, j + 1).h))
        start = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
        return F.aggregate(
            F.array_sort(F.transform(twice, lambda x: x.i)), start,
            lambda a, i: F.struct((a.n + F.least(F.lit(WINDOW), i - a["last"])).alias("n"), i.alias("last")),
            lambda a: a.n)

    # A one-element array holds the sorted windows, so that they are sorted once.
    return F.get(F.transform(F.array(placed), covered), 0)


def measure(docs: DataFrame) -> DataFrame:
    """Adds n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words to
    ``docs``, which needs a text.  A null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    words = docs.withColumn("_words", F.filter(F.split(text, SPACE), lambda w: w != ""))
    words = words.withColumn("_n", F.size("_words"))
    windows = F.when(F.col("_n") >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.col("_n") - WINDOW),
        lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(WINDOW)])))
    lines = words.withColumn("_windows", windows).withColumn(
        "_lines", F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    return lines.select(
        *docs.columns, F.col("_n").cast("long").alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.when(repeats, _repeated_words(F.col("_windows"))).otherwise(0).cast("long").alias("n_repeat_words"))


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """Probability of at most k successes in n trials, summed exactly term by
    term in logarithms."""
    odds = F.lit(p / (1 - p))
    zero = n * F.log(F.lit(1 - p))
    start = F.struct(zero.cast("double").alias("term"), zero.cast("double").alias("total"))

    def add(a: Column, i: Column) -> Column:
        term = a.term + F.log((n - i + 1) / i * odds)
        top = F.greatest(term, a.total)
        return F.struct(term.alias("term"), (top + F.log1p(F.exp(F.least(term, a.total) - top))).alias("total"))

    terms = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k.cast("long"))).otherwise(F.array().cast("array<bigint>"))
    return F.when(k >= n, 1.0).otherwise(F.aggregate(terms, start, add, lambda a: F.exp(a.total)))


def certified_cutoffs(measured: DataFrame, labels: DataFrame, risk: float = 0.01, error: float = 0.05) -> DataFrame:
    """One row per (stratum, rule) that has a certified cutoff.

    ``measured`` has doc_id, stratum and the columns of ``measure``; ``labels``
    has doc_id and quality (1: good, 0: bad, null: no label).  A document counts
    once, as bad if any of its labels says so.  ``risk`` bounds
    the share of a stratum's good documents that all rules together reject.
    """
    marked = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    once = F.min(F.struct("quality", *(c for c in measured.columns if c != "doc_id")))
    labelled = measured.join(marked, "doc_id").groupBy("doc_id").agg(once.alias("first")).select("first.*")
    values = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.expr(share).alias("value"))
                                 for name, share in RULES.items()]))
    exceeded = F.size(F.filter(F.array(*map(F.lit, CUTOFFS)), lambda c: F.col("r.value") > c))
    bins = (labelled.select("stratum", "quality", values.alias("r"))
            .groupBy("stratum", F.col("r.rule").alias("rule"), exceeded.alias("exceeded"))
            .agg(F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") == 0).alias("bad")))
    bins = materialize(bins, "bins")
    strata = bins.select("stratum").distinct().count()
    if strata > MAX_STRATA:
        raise ValueError(f"{strata} strata; choose a column with at most {MAX_STRATA} values")
    totals = bins.groupBy("stratum", "rule").agg(F.sum("good").alias("n"))
    tried = (bins.where("exceeded > 0").withColumn("cutoff", F.explode(F.expr("sequence(0, exceeded - 1)")))
             .groupBy("stratum", "rule", "cutoff").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")))
    chance = binomial_tail(F.col("good"), F.col("n"), risk / len(RULES))
    # A stricter cutoff rejects no fewer good documents and has no smaller
    # chance, so those below the bound are the ones before the first failure.
    tests = max(1, strata) * len(RULES)
    best = F.max(F.struct("bad", "cutoff")).alias("best")
    return (tried.join(totals, ["stratum", "rule"]).where((F.col("bad") > 0) & (chance <= error / tests))
            .groupBy("stratum", "rule").agg(best)
            .select("stratum", "rule", F.element_at(F.array(*map(F.lit, CUTOFFS)), F.col("best.cutoff") + 1).alias("cutoff")))


def judge_documents(docs: DataFrame, labels: DataFrame, stratum: str = "lang",
                    risk: float = 0.01, error: float = 0.05) -> DataFrame:
    """Counts, base rule and verdict for every row of ``docs`` (doc_id, text
    and the stratum column).

    ``base_failed``: fewer than 10 words, or over a fifth of them in repeated
    windows.  ``kept``: passes that and every certified cutoff of its stratum.
    A null stratum is one of its own; null texts have no words and fail.
    """
    measured = materialize(measure(docs.select("doc_id", F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"), "text"))
                           .drop("text"), "measured")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    measured = measured.withColumn("base_failed", failed)
    limits = (certified_cutoffs(measured.where("not base_failed"), labels, risk, error)
              .groupBy("stratum").pivot("rule", list(RULES)).agg(F.first("cutoff")))
    over = [F.coalesce(F.expr(share) > F.col(name), F.lit(False)) for name, share in RULES.items()]
    # At most MAX_STRATA rows
    judged = measured.join(F.broadcast(limits), "stratum", "left")
    rejected = F.when(F.col("base_failed"), True).otherwise(F.greatest(*over))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", (~rejected).alias("kept"))
