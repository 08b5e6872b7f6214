"""Evaluation metrics computed in one aggregation each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelpie.functions import arrays as A


def tolerance_accuracy(preds: DataFrame, label: str, prediction: str = "prediction",
                       tol: float = 1e-5) -> float:
    """Share of rows whose absolute error is strictly under ``tol``."""
    return preds.agg(F.avg((F.abs(F.col(label) - F.col(prediction)) < tol).cast("double"))).first()[0]


def classification_metrics(preds: DataFrame, label: str, log_probs: str) -> dict[str, float]:
    """Top-1 accuracy (first maximum wins) and mean negative log-likelihood
    of rows holding per-class log-probabilities."""
    hit = (A.argmax(log_probs) == F.col(label).cast("int")).cast("double")
    nll = -F.get(log_probs, F.col(label).cast("int"))
    row = preds.agg(F.avg(hit).alias("accuracy"), F.avg(nll).alias("nll")).first()
    return {"accuracy": row["accuracy"], "nll": row["nll"]}
