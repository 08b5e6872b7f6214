"""Model fitting and scoring: MLlib regressions, Gaussian naive Bayes,
least squares by gradient descent and the cross-entropy-method refit."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler, VectorIndexer
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kelpie.operators.networks import Nesterov, Network, fit_full_batch
from kelpie.operators.prep import present
from kelpie.session import materialize


def assemble_features(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Columns to one MLlib vector column."""
    return VectorAssembler(inputCols=list(cols), outputCol=out).transform(df)


def fit_linear(df: DataFrame, features: Sequence[str], label: str, max_iter: int = 10,
               reg: float = 0.3, l1_ratio: float = 0.8):
    """Elastic-net linear regression with intercept on a numeric target."""
    lr = LinearRegression(featuresCol="features", labelCol=label, maxIter=max_iter,
                          regParam=reg, elasticNetParam=l1_ratio)
    return lr.fit(assemble_features(df, features))


@dataclass
class TrainingSummary:
    """Coefficients, intercept, iterations, objective history and residuals."""
    coefficients: DataFrame
    objective_history: DataFrame
    residuals: DataFrame
    iterations: int


def training_summary(model, features: Sequence[str]) -> TrainingSummary:
    spark = model.summary.residuals.sparkSession
    s = model.summary
    coefs = spark.createDataFrame(
        [("intercept", float(model.intercept))] +
        [(f, float(c)) for f, c in zip(features, model.coefficients.toArray())],
        "term string, coefficient double")
    hist = spark.createDataFrame([(i, float(v)) for i, v in enumerate(s.objectiveHistory)],
                                 "iteration int, objective double")
    return TrainingSummary(coefs, hist, s.residuals, int(s.totalIterations))


def fit_forest(df: DataFrame, features: Sequence[str], label: str, trees: int = 20, depth: int = 5,
               bins: int = 32, max_categories: int = 4, seed: int = 42):
    """Random forest regression; features with at most ``max_categories``
    distinct values are indexed as categorical first."""
    indexer = VectorIndexer(inputCol="raw_features", outputCol="features", maxCategories=max_categories)
    forest = RandomForestRegressor(featuresCol="features", labelCol=label, numTrees=trees,
                                   maxDepth=depth, maxBins=bins, seed=seed)
    pipeline = Pipeline(stages=[indexer, forest])
    return pipeline.fit(assemble_features(df, features, "raw_features"))


def predict_forest(model, df: DataFrame, features: Sequence[str]) -> DataFrame:
    return model.transform(assemble_features(df, features, "raw_features"))


def regression_metrics(preds: DataFrame, label: str, prediction: str = "prediction") -> dict[str, float]:
    """MSE, RMSE and R^2 (about the mean of the scored rows) in one pass."""
    err = F.col(prediction) - F.col(label)
    row = preds.agg(F.avg(err * err).alias("mse"), F.var_pop(label).alias("var"),
                    F.count(F.lit(1)).alias("n")).first()
    mse, var = row["mse"], row["var"]
    r2 = 1.0 - mse / var if var else float("nan")
    return {"mse": mse, "rmse": math.sqrt(mse), "r2": r2}


def fit_gaussian_nb(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Class priors and per-class mean and population deviation of each
    feature's present values: one aggregation, then unpivoted."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in features:
        v = present(df, f)
        aggs += [F.count(v).alias(f"{f}__n"), F.avg(v).alias(f"{f}__mean"),
                 F.stddev_pop(v).alias(f"{f}__sd")]
    per_class = df.groupBy(F.col(label).alias("label")).agg(*aggs)
    total = F.sum("_rows").over(Window.partitionBy())
    per_class = per_class.withColumn("prior", F.col("_rows") / total)
    return per_class.select("label", "prior", F.inline(F.array(*[F.struct(
        F.lit(f).alias("feature"), F.col(f"{f}__n").alias("n"), F.col(f"{f}__mean").alias("mean"),
        F.col(f"{f}__sd").alias("stddev")) for f in features]))).select(
        "label", "feature", "prior", "n", "mean", "stddev")


def score_gaussian_nb(df: DataFrame, params: DataFrame, features: Sequence[str], key: str,
                      label: str, classes: Sequence[int] = (0, 1)) -> DataFrame:
    """Log of prior times normal densities per class, and the likelier class.

    The parameters (classes x features numbers) are read once and become
    literals of the scoring expression; features with a missing value or a
    zero deviation are skipped.  Ties go to the first class.
    """
    rows = params.collect()
    table = {(r["label"], r["feature"]): r for r in rows}
    priors = {r["label"]: r["prior"] for r in rows}
    scores = []
    half_log_2pi = 0.5 * math.log(2 * math.pi)
    for c in classes:
        expr = F.lit(math.log(priors[c]) if priors.get(c) else float("-inf"))
        for f in features:
            p = table.get((c, f))
            if p is None or p["stddev"] is None or p["stddev"] <= 0:
                continue
            sd, mu = float(p["stddev"]), float(p["mean"])
            v = present(df, f).cast("double")
            term = -half_log_2pi - math.log(sd) - ((v - mu) * (v - mu)) / (2 * sd * sd)
            expr = expr + F.coalesce(term, F.lit(0.0))
        scores.append(expr.alias(f"log_score_{c}"))
    scored = df.select(key, label, *scores)
    best = F.lit(classes[0])
    for c in classes[1:]:
        others = [F.col(f"log_score_{k}") for k in classes if k != c]
        top_other = others[0] if len(others) == 1 else F.greatest(*others)
        best = F.when(F.col(f"log_score_{c}") > top_other, F.lit(c)).otherwise(best)
    return scored.select(key, *[f"log_score_{c}" for c in classes], best.cast("int").alias("predicted"),
                         F.col(label).cast("int").alias("actual"))


def normal_equations(df: DataFrame, features: Sequence[str], label: str) -> tuple[np.ndarray, np.ndarray, int]:
    """``X^T X`` and ``X^T y`` (with an intercept column) in one pass."""
    cols = ["_one"] + list(features)
    base = df.withColumn("_one", F.lit(1.0))
    aggs = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            aggs.append(F.sum(F.col(a) * F.col(b)).alias(f"xx_{a}_{b}"))
        aggs.append(F.sum(F.col(a) * F.col(label)).alias(f"xy_{a}"))
    aggs.append(F.count(F.lit(1)).alias("_n"))
    row = base.agg(*aggs).first().asDict()
    k = len(cols)
    xtx = np.zeros((k, k))
    xty = np.zeros(k)
    for i, a in enumerate(cols):
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = row[f"xx_{a}_{cols[j]}"]
        xty[i] = row[f"xy_{a}"]
    return xtx, xty, int(row["_n"])


def least_squares_descent(df: DataFrame, features: Sequence[str], label: str, rate: float = 0.01,
                          tol: float = 1e-6, max_steps: int = 10_000):
    """Gradient descent on the mean squared error from zero, stopping when
    the largest parameter change is at most ``tol``.

    The gradient ``(2/n) (X^T X w - X^T y)`` depends on the data only
    through the normal equations, so one Spark pass suffices and every step
    is exact.  Returns (coefficients, steps, exact least-squares solution).
    """
    xtx, xty, n = normal_equations(df, features, label)
    w = np.zeros(len(xty))
    steps = 0
    while steps < max_steps:
        grad = (2.0 / n) * (xtx @ w - xty)
        new = w - rate * grad
        steps += 1
        change = np.max(np.abs(new - w))
        w = new
        if change <= tol:
            break
    exact = np.linalg.lstsq(xtx, xty, rcond=None)[0]
    return w, steps, exact


def elite_refit(candidates: DataFrame, group: str, key: str, score: str, value: str, k: int = 10, draws: int = 100,
                converged_at: float = 0.01, max_steps: int = 20, seed: int = 42) -> DataFrame:
    """Cross-entropy method on logged trials: narrows a normal distribution per
    ``group`` around the values that score best.

    Each step draws about ``draws`` trials as if they came from the current
    distribution: a trial's odds are its density there over its density among
    all logged ones.  Mean and population variance of the ``k`` best drawn give
    the next distribution.  A group is done when that variance is at most
    ``converged_at``, after ``max_steps`` steps, or when none is drawn any more.
    ``key`` tells trials apart; those without a score or value don't count.
    Returns group, steps, elite (how many were used), mean, variance and converged.
    """
    trials = materialize(candidates.select(group, key, score, value).dropna(), "trials")
    logged = trials.groupBy(group).agg(F.avg(value).alias("_m0"), F.greatest(F.var_pop(value), F.lit(1e-12)).alias("_v0"))
    state = materialize(logged.select("*", F.col("_m0").alias("_m"), F.col("_v0").alias("_v")), "state")
    results = []
    for step in range(1, max_steps + 1):
        now, then = ((F.col(value) - F.col(m)) ** 2 / (2 * F.col(v)) for m, v in (("_m", "_v"), ("_m0", "_v0")))
        odds = F.exp(F.least(then - now, F.lit(500.0)))
        weighed = trials.join(state, group).withColumn("_w", odds)
        totals = weighed.groupBy(group).agg(F.sum("_w").alias("_total"))
        chance = F.pmod(F.xxhash64(group, key, F.lit(seed + step)), F.lit(1 << 40)) / (1 << 40)
        drawn = weighed.join(totals, group).where(chance < draws * F.col("_w") / F.col("_total"))
        best = Window.partitionBy(group).orderBy(F.desc(score), value, key)
        elite = drawn.withColumn("_r", F.row_number().over(best)).where(F.col("_r") <= k)
        found = materialize(elite.groupBy(group).agg(
            F.lit(step).alias("steps"), F.count("*").alias("elite"), F.avg(value).alias("mean"),
            F.var_pop(value).alias("variance")).withColumn("converged", F.col("variance") <= converged_at), "elite")
        results.append(found)
        moved = found.where("not converged").select(group, "mean", "variance")
        state = materialize(state.join(moved, group).select(
            group, "_m0", "_v0", F.col("mean").alias("_m"), F.col("variance").alias("_v")), "state")
        if state.isEmpty():
            break
    every = reduce(DataFrame.unionByName, results)
    names = ["steps", "elite", "mean", "variance", "converged"]
    return every.groupBy(group).agg(F.max(F.struct(*names)).alias("last")).select(group, "last.*")


def fit_wave(df: DataFrame, is_train: Column, steps: int = 100, seed: int = 42) -> tuple[tuple[float, float], list[float]]:
    """Fits y = a sin x + b cos x, with a^2 + b^2 at most 1, to the train rows
    of ``df`` (x, y) by full-batch momentum steps.

    Returns (a, b) and the mean squared error over all rows after each step,
    which is measured for all steps in one pass.  Rows without a finite x and
    y don't count.
    """
    finite = ~F.isnan("x") & ~F.isnan("y") & (F.abs("x") < math.inf) & (F.abs("y") < math.inf)
    rows = df.where(finite).select(F.sin("x").alias("sine"), F.cos("x").alias("cosine"), "y", is_train.alias("train"))
    rows = rows.persist()
    path = []

    def constrain(net: Network) -> None:
        wave = net.weights[0].ravel()
        wave = wave / max(1.0, float(np.linalg.norm(wave)))
        net.weights, net.biases = [wave.reshape(2, 1)], [np.zeros(1)]
        path.append(wave.tolist())

    fit_full_batch(rows.where("train"), ["sine", "cosine"], "y", [2, 1], "linear", "mse", 0.1, steps, seed,
                   optimizer=Nesterov, after_step=constrain)
    errors = rows.agg(*[F.avg((a * F.col("sine") + b * F.col("cosine") - F.col("y")) ** 2) for a, b in path]).first()
    rows.unpersist()
    return tuple(path[-1]), list(errors)
