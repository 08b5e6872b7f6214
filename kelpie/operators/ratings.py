"""Ratings of players from the results of their games alone."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelpie.operators.scan import assign_ids
from kelpie.session import materialize

SCALE = 400 / math.log(10)
MEAN = 1500.0


def rate_players(games: DataFrame) -> DataFrame:
    """player_id, games and rating from ``games`` (white, black, score), where
    score is White's: 1, 0.5 or 0.

    The expected score is logistic in the difference of two ratings, on the
    usual scale of 400 points for odds of ten to one, and a standard normal
    prior holds all ratings near 1500.  The likeliest ratings are thus the
    coefficients of a ridge logistic regression with a row for each pairing: 1
    for White, -1 for Black.  Games of a pairing are added up first, so the
    fit's rows are pairings; the driver holds one number per player.  Games of a
    player against themselves and those without a score don't count.
    """
    pairs = materialize(games.where("white != black and score is not null").groupBy("white", "black").agg(
        F.sum("score").alias("won"), F.count("*").alias("games")), "pairings")
    sides = pairs.select(F.explode(F.array("white", "black")).alias("player_id"), "games")
    players = sides.groupBy("player_id").agg(F.sum("games").alias("games"))
    players = materialize(assign_ids(players, ["player_id"], "place", start=-1), "players")
    count, total = players.count(), pairs.agg(F.sum("games")).first()[0]
    if not count:
        return players.select("player_id", "games", F.lit(MEAN).alias("rating"))

    @F.udf(VectorUDT())
    def against(white, black):
        return SparseVector(count, {white: 1.0, black: -1.0})

    white, black = (players.select(F.col("player_id").alias(side), F.col("place").alias(f"{side}_place"))
                    for side in ("white", "black"))
    outcomes = F.explode(F.array(F.struct(F.lit(1.0).alias("label"), F.col("won").alias("weight")),
                                 F.struct(F.lit(0.0).alias("label"), (F.col("games") - F.col("won")).alias("weight"))))
    rows = (pairs.join(white, "white").join(black, "black")
            .select(against("white_place", "black_place").alias("features"), outcomes.alias("o")).select("features", "o.*"))
    model = LogisticRegression(weightCol="weight", regParam=1 / total, fitIntercept=False, standardization=False,
                               maxIter=1000, tol=1e-12, family="binomial").fit(rows.where("weight > 0"))
    strength = enumerate(model.coefficients.toArray().tolist())
    ratings = players.sparkSession.createDataFrame([(i, MEAN + SCALE * x) for i, x in strength], "place long, rating double")
    return players.join(ratings, "place").select("player_id", "games", "rating")
