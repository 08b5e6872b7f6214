"""Ratings and thinking times on small games made up here."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from kelpie.functions.chess import clocks_of_moves
from kelpie.operators.ratings import rate_players
from kelpie.plans.chess import spent_times


def test_ratings_are_the_likeliest(spark):
    draw = np.random.default_rng(2)
    games = [(f"p{w}", f"p{b}", float(draw.choice([0, 0.5, 1]))) for w, b in draw.integers(0, 9, (80, 2))] + [("solo", "p1", 1.0)]
    table = spark.createDataFrame([*games, ("p1", "p2", None)], "white string, black string, score double")
    found = {r.player_id: r for r in rate_players(table).collect()}
    names = sorted({p for w, b, _ in games if w != b for p in (w, b)})
    assert sorted(found) == names
    x = np.array([(found[p].rating - 1500) * math.log(10) / 400 for p in names])
    slope = -x  # of the likelihood, zero at its top
    for w, b, s in games:
        if w != b:
            i, j = names.index(w), names.index(b)
            rest = s - 1 / (1 + math.exp(x[j] - x[i]))
            slope[i] += rest
            slope[j] -= rest
    assert np.abs(slope).max() < 1e-5 and abs(x.sum()) < 1e-6
    assert {p: found[p].games for p in names} == {p: sum(p in (w, b) for w, b, _ in games if w != b) for p in names}
    turned = rate_players(table.select(F.col("black").alias("white"), F.col("white").alias("black"), (1 - F.col("score")).alias("score")))
    assert all(r.rating == pytest.approx(found[r.player_id].rating, abs=1e-3) for r in turned.collect())
    assert rate_players(table.where("false")).count() == 0


def test_clocks_belong_to_main_line_moves(spark):
    texts = {
        "1. e4 {[%clk 0:03:00]} 1... e5 {[%clk 0:02:59.5]} 2. Nf3 {a plan} {[%clk 0:02:50]} {[%clk 0:00:01]} 1-0": [180, 179.5, 170],
        "1. e4 (1. d4 {[%clk 0:00:07]} (1. c4 {[%clk 0:00:08]}) d5) {[%clk 1:00:00]} e5 2. c3 {x [%clk 0:00:09]} *": [3600, None, None],
        "{[%clk 0:09:00]} 1. e4 {see {[%clk 0:05:00]} 1... e5 {[%clk 0:04:00]}": [None, 240],
        "1/2-1/2": [], "": [],
    }
    rows = spark.createDataFrame([(i, f'[Event "x"]\r\n[Site "{{[%clk 0:00:05]}}"]\r\n\r\n{t}') for i, t in enumerate(texts)], "i int, pgn string")
    found = {r.i: r.c for r in rows.select("i", clocks_of_moves("pgn").alias("c")).collect()}
    assert [found[i] for i in range(len(texts))] == list(texts.values())


def test_time_spent_per_player(spark):
    games = [("a", "b", "blitz", "180+2", [180.0, 170.0, 175.0, None, 100.0, 90.0, 101.0]),
             ("b", "a", "blitz", "180", [180.0, 180.0, 178.5, 170.0]), ("a", "c", "rapid", "600", [600.0])]
    table = spark.createDataFrame(games, "white_player_id string, black_player_id string, time_class string, time_control string, clocks array<double>")
    found = {(r.player_id, r.time_class): (r.moves, r.mean_seconds, r.longest_seconds) for r in spent_times(table).collect()}
    assert found == {("a", "blitz"): (4, (7 + 77 + 1 + 10) / 4, 77.0), ("b", "blitz"): (1, 1.5, 1.5)}
