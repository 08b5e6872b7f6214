"""Tabular learning jobs: the credit default table and the song-year CSV.

Each public function takes ``(spark, tables_dir)`` where ``tables_dir``
holds ``credit_accounts`` and ``track_lines``.  Jobs that write files put
them in a fresh folder under the session's checkpoint root.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kelpie.operators import models as M
from kelpie.operators import networks as N
from kelpie.operators import prep as P
from kelpie.plans.courses import read_number, read_whole
from kelpie.session import materialize, scratch_dir
from kelpie.sources.tables import read_table

SEED = 42

CREDIT_COLUMNS = (
    ["account_id", "limit_bal", "sex", "education", "marriage", "age"]
    + [f"pay_{i}" for i in range(1, 7)]
    + [f"bill_amt_{i}" for i in range(1, 7)]
    + [f"paid_amt_{i}" for i in range(1, 7)]
    + ["default_next_month"])
LABEL = "default_next_month"
CREDIT_FEATURES = [c for c in CREDIT_COLUMNS if c not in ("account_id", LABEL)]
MODEL_FEATURES = [c for c in CREDIT_FEATURES if c != "sex"]

TRACK_FEATURES = [f"f{i}" for i in range(1, 13)]


def credit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "credit_accounts")


def accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per account (repeated rows are copies)."""
    return credit(spark, tables_dir).dropDuplicates(["account_id"])


def missing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing count and percent per credit column, plus the grand total."""
    df = credit(spark, tables_dir)
    return P.missing_profile(df, df.columns)


def outlier_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of rows beyond mean +- 3 sample deviations per column."""
    df = credit(spark, tables_dir)
    return P.outlier_profile(df, [c for c in df.columns if c != "account_id"])


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and percent of each default label."""
    return P.class_balance(credit(spark, tables_dir), LABEL)


def oversample_minority(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account once (copy 0) plus minority draws up to the majority count."""
    out = P.oversample(accounts(spark, tables_dir), "account_id", LABEL, SEED)
    return out.select("account_id", LABEL, "copy")


def minmax_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every credit feature scaled to [0, 1] by its own minimum and maximum."""
    df = credit(spark, tables_dir)
    scaled = P.minmax_scale(df, CREDIT_FEATURES)
    return scaled.select("account_id", LABEL, *CREDIT_FEATURES)


def index_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Education codes indexed by falling frequency."""
    return P.index_labels(credit(spark, tables_dir), "education")


def index_categoricals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credit features with at most four distinct values, with value indices."""
    return P.index_categoricals(credit(spark, tables_dir), CREDIT_FEATURES, 4)


def gaussian_nb_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Priors and per-class mean and population deviation of each feature."""
    return M.fit_gaussian_nb(accounts(spark, tables_dir), MODEL_FEATURES, LABEL)


def gaussian_nb_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account: log score under each class and the likelier class."""
    df = accounts(spark, tables_dir)
    params = M.fit_gaussian_nb(df, MODEL_FEATURES, LABEL)
    return M.score_gaussian_nb(df, params, MODEL_FEATURES, "account_id", LABEL)


def prepared_splits(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Preparation job for the default classifier.

    Profiles missing values and outliers, splits accounts 60/20/20 (dev and
    test get ``ceil(0.2 n)`` each), fits min-max scaling on train only,
    oversamples train's minority class and writes each split as CSV with a
    header and the label last.  Returns the written rows with their split.
    """
    out_dir = out_dir or scratch_dir(spark, "credit-features")
    df = accounts(spark, tables_dir)
    P.missing_profile(df, df.columns).write.mode("overwrite").parquet(f"{out_dir}/missing_profile")
    P.outlier_profile(df, [c for c in df.columns if c != "account_id"]).write.mode("overwrite").parquet(
        f"{out_dir}/outlier_profile")
    n = df.count()
    hold = math.ceil(0.2 * n)
    split = P.split_exact(df, "account_id", [("dev", hold), ("test", hold)], SEED)
    bounds = P.minmax_bounds(split.where(F.col("split") == "train"), MODEL_FEATURES)
    scaled = P.minmax_apply(split, bounds)
    train = P.oversample(scaled.where(F.col("split") == "train"), "account_id", LABEL, SEED).drop("copy")
    rows = train.unionByName(scaled.where(F.col("split") != "train"))
    rows = rows.select("split", *MODEL_FEATURES, F.col(LABEL).cast("int").alias(LABEL))
    rows.write.mode("overwrite").partitionBy("split").option("header", True).csv(f"{out_dir}/features")
    schema = T.StructType([T.StructField(c, T.DoubleType()) for c in MODEL_FEATURES]
                          + [T.StructField(LABEL, T.IntegerType()), T.StructField("split", T.StringType())])
    back = spark.read.schema(schema).option("header", True).csv(f"{out_dir}/features")
    return back.select("split", *MODEL_FEATURES, LABEL)


def prepare_credit_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole preparation job: written train, dev and test rows."""
    return prepared_splits(spark, tables_dir)


def sigmoid_unit_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sigmoid unit fitted to the default label by squared error (Adam,
    full batch, 100 epochs); loss after each epoch."""
    train = prepared_splits(spark, tables_dir).where(F.col("split") == "train").na.fill(0.0)
    _, history = N.fit_full_batch(train, MODEL_FEATURES, LABEL, [len(MODEL_FEATURES), 1], "sigmoid",
                                  "mse", 0.01, 100, SEED)
    return spark.createDataFrame([(i + 1, float(v)) for i, v in enumerate(history)], "epoch int, loss double")


def _epoch_scores(df: DataFrame, nets: list[N.Network], batch: int = 128) -> dict[int, tuple[float, float]]:
    """For each network, numbered from 1: the mean of the batches' mean
    negative log-likelihoods, and top-1 accuracy, in one pass over ``df``."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            x = np.column_stack([rows.column(f).to_numpy() for f in MODEL_FEATURES])
            y, at = rows.column(LABEL).to_numpy(), np.arange(rows.num_rows)
            for i, net in enumerate(nets, 1):
                logp = net.forward(x)[0]
                yield pa.record_batch({"net": pa.array(np.full(len(at), i), pa.int32()), "k": rows.column("_k"),
                                       "nll": -logp[at, y], "hit": (logp.argmax(axis=1) == y).astype(float)})

    scored = df.select("_k", *MODEL_FEATURES, LABEL).mapInArrow(score, "net int, k long, nll double, hit double")
    per_batch = scored.groupBy("net", F.floor(F.col("k") / batch)).agg(
        F.avg("nll").alias("loss"), F.count("*").alias("n"), F.sum("hit").alias("hits"))
    rows = per_batch.groupBy("net").agg(F.avg("loss"), F.sum("hits") / F.sum("n")).collect()
    return {r[0]: (r[1], r[2]) for r in rows}


def default_classifier(spark: SparkSession, tables_dir: str, epochs: int = 50, report_dir: str | None = None):
    """Dropout ReLU network (100, 100, 50) on the prepared credit features.

    Returns (per-epoch history DataFrame, test metrics dict).  Test accuracy
    and mean negative log-likelihood are also written as JSON to the report
    folder.
    """
    report_dir = report_dir or scratch_dir(spark, "credit-classifier")
    rows = prepared_splits(spark, tables_dir, f"{report_dir}/prepared").na.fill(0.0)
    train, dev, test = (materialize(_numbered(rows.where(F.col("split") == name)), name) for name in ("train", "dev", "test"))
    fitted = N.fit_mini_batch(train, "_k", MODEL_FEATURES, LABEL, [len(MODEL_FEATURES), 100, 100, 50, 2],
                              "log_softmax", "nll", 0.001, epochs, 128, SEED, dropout=0.1, decay=5.0)
    scores = _epoch_scores(dev, [net for net, _ in fitted])
    history = [(i, float(loss), *map(float, scores.get(i, (math.nan, math.nan)))) for i, (_, loss) in enumerate(fitted, 1)]
    test_loss, test_accuracy = _epoch_scores(test, [fitted[-1][0]]).get(1, (math.nan, math.nan))
    metrics = {"test_accuracy": test_accuracy, "test_nll": test_loss, "test_rows": test.count()}
    spark.createDataFrame([(json.dumps(metrics),)], "report string").write.mode("overwrite").text(
        f"{report_dir}/test_metrics")
    return spark.createDataFrame(history, "epoch int, train_loss double, dev_loss double, dev_accuracy double"), metrics


def _numbered(df: DataFrame) -> DataFrame:
    """Adds ``_k``, a dense 0-based row key in a deterministic order."""
    from kelpie.operators.scan import assign_ids
    return assign_ids(df.withColumn("_h", F.xxhash64(*df.columns)), ["_h", *df.columns], "_k", start=-1).drop("_h")


def mlp_default_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-epoch train loss, dev loss and dev accuracy of the classifier."""
    return default_classifier(spark, tables_dir)[0]


# ----------------------------------------------------------------- songs

def parse_tracks(track_lines: DataFrame) -> DataFrame:
    """Headerless ``year,f1,...,f12`` lines to typed columns; a field that
    does not read fully as a number is null."""
    fields = F.split("line", ",")
    return track_lines.select(
        "line_no",
        read_whole(F.get(fields, 0)).cast("int").alias("year"),
        *[read_number(F.get(fields, i)).alias(f"f{i}") for i in range(1, 13)])


def parse_track_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The song CSV as typed rows: year, then twelve features."""
    return parse_tracks(read_table(spark, tables_dir, "track_lines"))


def complete_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed song rows with no null field."""
    return parse_track_lines(spark, tables_dir).dropna()


def shuffle_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One epoch's seeded permutation of song rows in batches of 128."""
    lines = read_table(spark, tables_dir, "track_lines").select("line_no")
    return P.shuffle_batches(lines, "line_no", 128, SEED, epoch=1).select("line_no", "batch", "slot")


def exact_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded 80/20 split with exactly floor(0.2 n) test rows."""
    lines = read_table(spark, tables_dir, "track_lines").select("line_no")
    n = lines.count()
    return P.split_exact(lines, "line_no", [("test", int(math.floor(0.2 * n)))], SEED).select("line_no", "split")


def random_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate seeded 70/30 split decided by each row's line number."""
    lines = read_table(spark, tables_dir, "track_lines").select("line_no")
    return P.split_random(lines, "line_no", [("train", 0.7), ("test", 0.3)], SEED).select("line_no", "split")


def _split_tracks(spark: SparkSession, tables_dir: str):
    tracks = complete_tracks(spark, tables_dir)
    split = P.split_random(tracks, "line_no", [("train", 0.7), ("test", 0.3)], SEED)
    return split.where(F.col("split") == "train"), split.where(F.col("split") == "test")


def _metrics_frame(spark: SparkSession, rows: list[tuple[str, float]]) -> DataFrame:
    return spark.createDataFrame([(k, float(v)) for k, v in rows], "metric string, value double")


def elastic_net_year_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elastic-net regression of year on f1..f12 with holdout metrics.

    The training summary (coefficients, intercept, objective history and
    residuals) is written to a report folder.
    """
    train, test = _split_tracks(spark, tables_dir)
    model = M.fit_linear(train, TRACK_FEATURES, "year")
    summary = M.training_summary(model, TRACK_FEATURES)
    report = scratch_dir(spark, "year-elastic-net")
    summary.coefficients.write.mode("overwrite").parquet(f"{report}/coefficients")
    summary.objective_history.write.mode("overwrite").parquet(f"{report}/objective_history")
    summary.residuals.write.mode("overwrite").parquet(f"{report}/residuals")
    preds = model.transform(M.assemble_features(test, TRACK_FEATURES))
    m = M.regression_metrics(preds, "year")
    return _metrics_frame(spark, [("mse", m["mse"]), ("rmse", m["rmse"]), ("r2", m["r2"]),
                                  ("iterations", summary.iterations)])


def random_forest_year_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Random forest (20 trees, depth 5, 32 bins) of year on song features.

    The text dump of the fitted trees is written to a report folder.
    """
    train, test = _split_tracks(spark, tables_dir)
    model = M.fit_forest(train, TRACK_FEATURES, "year", seed=SEED)
    forest = model.stages[-1]
    report = scratch_dir(spark, "year-forest")
    spark.createDataFrame([(forest.toDebugString,)], "trees string").write.mode("overwrite").text(
        f"{report}/trees")
    m = M.regression_metrics(M.predict_forest(model, test, TRACK_FEATURES), "year")
    return _metrics_frame(spark, [("rmse", m["rmse"]), ("r2", m["r2"]), ("trees", forest.getNumTrees)])


def least_squares_descent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gradient descent to the least-squares fit of year on min-max scaled
    features (rate 0.01, until the largest change is at most 1e-6)."""
    tracks = complete_tracks(spark, tables_dir)
    scaled = P.minmax_scale(tracks, TRACK_FEATURES).na.fill(0.0, TRACK_FEATURES)
    w, steps, _ = M.least_squares_descent(scaled, TRACK_FEATURES, "year")
    terms = ["intercept"] + TRACK_FEATURES
    return spark.createDataFrame([(t, float(c), int(steps)) for t, c in zip(terms, w)],
                                 "term string, coefficient double, steps int")


def mlp_year_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ReLU network (100, 50, 25) regressing year, full-batch Adam, 100 epochs.

    Features are min-max scaled on the train split of an exact 80/20 split;
    the year is standardized with train statistics while fitting and mapped
    back for the reported errors.
    """
    tracks = complete_tracks(spark, tables_dir)
    n = tracks.count()
    split = P.split_exact(tracks, "line_no", [("test", int(math.floor(0.2 * n)))], SEED)
    train_raw = split.where(F.col("split") == "train")
    bounds = P.minmax_bounds(train_raw, TRACK_FEATURES)
    scaled = P.minmax_apply(split, bounds).na.fill(0.0, TRACK_FEATURES)
    stats = train_raw.agg(F.avg("year"), F.stddev_pop("year")).first()
    mu, sd = float(stats[0]), float(stats[1]) or 1.0
    scaled = scaled.withColumn("_y", (F.col("year") - mu) / sd)
    train = scaled.where(F.col("split") == "train")
    test = scaled.where(F.col("split") == "test")
    net, _ = N.fit_full_batch(train, TRACK_FEATURES, "_y", [12, 100, 50, 25, 1], "linear", "mse", 0.01,
                              100, SEED)

    def errors(df):
        p = N.predict(df, net, TRACK_FEATURES, "_p", keep=["year"]).withColumn(
            "prediction", F.col("_p") * sd + mu)
        return M.regression_metrics(p, "year")

    tr, te = errors(train), errors(test)
    return _metrics_frame(spark, [("train_mse", tr["mse"]), ("test_mse", te["mse"]), ("test_r2", te["r2"])])


def wave_report(points: DataFrame, train_share: float = 0.75) -> DataFrame:
    """One row on a sine-shaped curve fitted to ``points`` (x, y): the number of
    rows, a and b of ``a sin x + b cos x``, the mean squared error, and the share
    of rows met within 1e-5 (both over all rows).

    The fit uses a seeded share of the rows, rounded down.  The error after each
    training step is written to a report folder.
    """
    spark = points.sparkSession
    rows = materialize(_numbered(points), "points")
    count = rows.count()
    (a, b), errors = M.fit_wave(rows, F.col("_k") < math.floor(train_share * count), seed=SEED) if count else ((0.0, 0.0), [])
    spark.createDataFrame([(i, e) for i, e in enumerate(errors, 1)], "step int, mse double").write.parquet(
        f"{scratch_dir(spark, 'wave')}/errors")
    gap = F.lit(a) * F.sin("x") + F.lit(b) * F.cos("x") - F.col("y")
    return rows.agg(F.count("*").alias("rows"), F.lit(a).alias("a"), F.lit(b).alias("b"), F.avg(gap * gap).alias("mse"),
                    F.avg((F.abs(gap) < 1e-5).cast("double")).alias("accuracy"))


# ------------------------------------------------------- training logs

def batch_epochs(batches: DataFrame) -> DataFrame:
    """Per run and epoch: unweighted means over batches of loss (NaN left
    out) and accuracy (correct / rows) for the train and dev phases, and the
    number of batches of each."""
    unique = batches.dropDuplicates(["run_id", "epoch", "phase", "batch"])
    loss = F.when(~F.isnan("loss"), F.col("loss"))
    acc = F.try_divide(F.col("correct").cast("double"), F.col("rows").cast("double"))
    aggs = []
    for phase in ("train", "dev"):
        is_phase = F.col("phase") == phase
        aggs += [F.avg(F.when(is_phase, loss)).alias(f"{phase}_loss"),
                 F.avg(F.when(is_phase, acc)).alias(f"{phase}_accuracy"),
                 F.count_if(is_phase).alias(f"{phase}_batches")]
    out = unique.groupBy("run_id", "epoch").agg(*aggs)
    return out.select("run_id", "epoch", "train_loss", "dev_loss", "train_accuracy", "dev_accuracy",
                      "train_batches", "dev_batches")


def epoch_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and dev loss and accuracy per run and epoch from the batch log."""
    return batch_epochs(read_table(spark, tables_dir, "training_batches"))


def batch_model_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores every complete song row with a previously saved model: the
    year forest is fitted on the train split, saved under the checkpoint
    root, loaded back and applied to all rows."""
    from pyspark.ml import PipelineModel
    train, _ = _split_tracks(spark, tables_dir)
    path = scratch_dir(spark, "year-model")
    M.fit_forest(train, TRACK_FEATURES, "year", seed=SEED).write().overwrite().save(path)
    model = PipelineModel.load(path)
    scored = M.predict_forest(model, complete_tracks(spark, tables_dir), TRACK_FEATURES)
    return scored.select("line_no", "year", "prediction")
