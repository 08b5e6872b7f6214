"""Small hand-built cases for the operators, including odd rows."""

import datetime as dt
import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from kelpie.functions import chess as C
from kelpie.functions import messages as MSG
from kelpie.operators import prep as P
from kelpie.operators import scan
from kelpie.operators import trajectories as R
from kelpie.operators.scan import assign_ids, ordered_scan
from kelpie.plans import issues as I
from kelpie.plans import warehouse as W

# A made-up game record for the test.
PGN = """[Event "Spring Open"]
[White "Ada"]
[Black "Bo"]
[Result "1-0"]
[Date "2021.05.03"]
[EndTime "9:02:03 PDT"]
[TimeControl "180+2"]

1. e4 {[%clk 0:03:00]} 1... e5 2. Qh5 (2. Nf3 Nc6 (2... d6)) 2... Nc6\r
3. Bc4 Nf6 4. Qxf7# 1-0
"""


def test_time_classes(spark):
    controls = ["179", "180", "599", "600", "3600", "3601", "1/86400", "-", None, "180+2"]
    df = spark.createDataFrame([(c,) for c in controls], "c string")
    got = [r[0] for r in df.select(C.time_class("c")).collect()]
    assert got == ["bullet", "blitz", "blitz", "rapid", "rapid", "standard", "daily", None, None, "blitz"]


def test_results_and_timestamp(spark):
    df = spark.createDataFrame([("1-0",), ("0-1",), ("1/2-1/2",), ("*",)], "r string")
    codes = [r[0] for r in df.select(C.encode_result("r")).collect()]
    assert codes == ["W", "B", "D", "D"]
    back = [r[0] for r in df.select(C.decode_result(C.encode_result("r"))).collect()]
    assert back == ["1-0", "0-1", "1/2-1/2", "1/2-1/2"]
    ts = spark.createDataFrame([("2021.05.03", "9:02:03 PDT")], "d string, t string").select(
        C.game_timestamp("d", "t")).first()[0]
    assert ts == dt.datetime(2021, 5, 3, 9, 2, 3)


def test_game_record_turns_and_movetext(spark):
    texts = spark.createDataFrame(
        [(1, "f.pgn", 1, None, dt.datetime(2024, 1, 1), PGN)],
        "record_id long, source_file string, file_pos int, tournament_url string, landed_at timestamp_ntz, pgn string")
    rec = W.game_records(texts).first()
    assert rec["white"] == "ada" and rec["black"] == "bo" and not rec["black_first"]
    assert rec["moves"] == ["e4", "e5", "Qh5", "Nc6", "Bc4", "Nf6", "Qxf7#"]
    turns = W.game_records(texts).select(F.inline(C.pair_turns(F.col("moves")))).collect()
    assert [tuple(t) for t in turns] == [(1, "e4", "e5"), (2, "Qh5", "Nc6"), (3, "Bc4", "Nf6"), (4, "Qxf7#", None)]
    turn_df = spark.createDataFrame([(1, t[0], t[1], t[2]) for t in turns],
                                    "game_id long, turn int, white_move string, black_move string")
    games = spark.createDataFrame([(1, "W"), (2, "D")], "game_id long, result string")
    text = {r[0]: r[1] for r in W.movetext(turn_df, games).collect()}
    assert text == {1: "1. e4 e5 2. Qh5 Nc6 3. Bc4 Nf6 4. Qxf7# 1-0", 2: "1/2-1/2"}


def test_black_first_and_missing_tag(spark):
    black_first = '[White "a"]\n[Black "b"]\n\n1... e5 2. Nf3 *'
    texts = spark.createDataFrame([(1, black_first)], "record_id long, pgn string")
    rec = W.game_records(texts.select(
        "record_id", F.lit("f").alias("source_file"), F.lit(1).alias("file_pos"),
        F.lit(None).cast("string").alias("tournament_url"), F.lit(None).cast("timestamp_ntz").alias("landed_at"),
        "pgn")).first()
    assert rec["black_first"] and rec["time_control_tag"] is None


@pytest.mark.parametrize("exclusive", [False, True])
@pytest.mark.parametrize("rows_per_range", [170, 5000])
def test_ordered_scan_matches_window_with_hot_key(spark, exclusive, rows_per_range):
    # One key holds a third of the rows.
    df = spark.range(0, 3000).select(
        "id", F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 11).alias("k"),
        (F.col("id") % 5).cast("double").alias("v"))
    out = ordered_scan(df, ["k"], ["id"], number="n", sums={"s": F.col("v")}, maxes={"m": F.col("v")},
                       exclusive=exclusive, rows_per_range=rows_per_range)
    frame = Window.partitionBy("k").orderBy("id").rowsBetween(
        Window.unboundedPreceding, -1 if exclusive else Window.currentRow)
    ref = df.select("id", F.row_number().over(Window.partitionBy("k").orderBy("id")).alias("n2"),
                    F.coalesce(F.sum("v").over(frame), F.lit(0.0)).alias("s2"), F.max("v").over(frame).alias("m2"))
    bad = out.join(ref, "id").where((F.col("n") != F.col("n2")) | (F.col("s") != F.col("s2"))
                                    | ~F.col("m").eqNullSafe(F.col("m2")))
    assert out.count() == 3000 and bad.count() == 0


@pytest.mark.parametrize("keys", [[], ["k"]])
def test_values_carried_over_ranges_pass_null_keys_and_gaps(spark, keys):
    # Seven values in 900 rows: most ranges have none and take an earlier one.
    df = spark.range(900).select("id", F.when(F.col("id") % 3 > 0, F.col("id") % 3).alias("k"),
                                 F.when(F.col("id") % 130 == 0, F.struct("id")).alias("v"))
    seen, expected = {}, {}
    for row in df.orderBy("id").collect():
        key = row.k if keys else 0
        seen[key] = row.v or seen.get(key)
        expected[row.id] = seen[key]
    for size in (50, 1000):
        out = ordered_scan(df, keys, ["id"], lasts={"last": F.col("v")}, rows_per_range=size)
        assert out.columns == ["id", "k", "v", "last"]
        assert {r.id: r["last"] for r in out.collect()} == expected


def test_assign_ids_dense_and_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(scan, "ROWS_PER_RANGE", 60)
    df = spark.range(0, 500).select(((F.col("id") * 37) % 500).alias("x"))
    a = {r[0]: r[1] for r in assign_ids(df, ["x"], "id", start=10).collect()}
    b = {r[0]: r[1] for r in assign_ids(df.repartition(7), ["x"], "id", start=10).collect()}
    assert a == b and sorted(a.values()) == list(range(11, 511))


def test_splits_and_batches(spark):
    df = spark.range(1, 1001).withColumnRenamed("id", "line_no")
    exact = P.split_exact(df, "line_no", [("test", 200)], 42)
    assert exact.where(F.col("split") == "test").count() == 200 and exact.count() == 1000
    r1 = {r[0]: r[1] for r in P.split_random(df, "line_no", [("train", 0.7), ("test", 0.3)], 42).collect()}
    r2 = {r[0]: r[1] for r in P.split_random(df.repartition(5), "line_no", [("train", 0.7), ("test", 0.3)], 42).collect()}
    assert r1 == r2
    n_train = sum(1 for v in r1.values() if v == "train")
    assert abs(n_train - 700) <= 4 * math.sqrt(0.21 * 1000) + 1
    b = P.shuffle_batches(df, "line_no", 128, 42, 1)
    pairs = sorted((r[0], r[1]) for r in b.select("batch", "slot").collect())
    assert pairs == [(i // 128, i % 128) for i in range(1000)]


def test_oversample_exact(spark):
    rows = [(i, 1 if i % 4 == 0 else 0) for i in range(1, 102)]
    df = spark.createDataFrame(rows, "account_id long, y int")
    out = P.oversample(df, "account_id", "y", 42)
    counts = {r[0]: r[1] for r in out.groupBy("y").count().collect()}
    assert counts[0] == counts[1] == 76
    assert out.where(F.col("copy") == 0).count() == 101


def test_outlier_share_rounds_half_even(spark):
    df = spark.createDataFrame([(0.0,)] * 15 + [(100.0,)], "x double")
    row = P.outlier_profile(df, ["x"], 3.0).first()
    assert row["outliers"] == 1 and row["share"] == 0.062


def test_missing_profile_counts_nan(spark):
    df = spark.createDataFrame([(1.0, None), (float("nan"), 2), (None, 3)], "a double, b int")
    got = {r[0]: r[1] for r in P.missing_profile(df, ["a", "b"]).collect()}
    assert got == {"a": 2, "b": 1, "*": 3}


def test_returns_advantages_targets(spark):
    steps = spark.createDataFrame([(1, 0, 1.0), (1, 1, 2.0), (1, 2, 3.0)], "episode_id long, step int, reward double")
    g = {r["step"]: r["return_raw"] for r in R.discounted_returns(steps, F.lit(0.5)).collect()}
    assert g == pytest.approx({0: 2.75, 1: 3.5, 2: 3.0})
    deltas = spark.createDataFrame([(1, 0, 1.0), (1, 1, 1.0), (2, 0, 1.0), (2, 1, None), (2, 2, 2.0)],
                                   "episode_id long, step int, delta double")
    adv = {(r[0], r[1]): r[2] for r in R.gae(deltas, 0.95, 0.95).select("episode_id", "step", "advantage").collect()}
    assert adv == pytest.approx({(1, 0): 1.9025, (1, 1): 1.0, (2, 0): 1.0, (2, 2): 2.0})
    q = spark.createDataFrame([(1, 0, 1, [0.0, 0.0], 0.0, 1.0, [2.0, 4.0], False),
                               (1, 1, 1, [0.0, 0.0], 0.0, 1.0, [2.0, 4.0], True)],
                              "episode_id long, step int, run_id long, q array<double>, action double, reward double, "
                              "next_q array<double>, done boolean")
    t = {r["step"]: r["target"] for r in R.q_targets(q, 0.99).collect()}
    assert t == pytest.approx({0: 4.96, 1: 1.0})


def test_clipped_surrogate(spark):
    df = spark.createDataFrame([(1.5, 2.0), (1.5, -2.0)], "ratio double, a double")
    got = [r[0] for r in df.select(R.clipped_surrogate(F.col("ratio"), F.col("a"), F.lit(0.2))).collect()]
    assert got == pytest.approx([-2.4, 3.0])


def test_distribution_projection(spark):
    df = spark.createDataFrame([([0.2, 0.5, 0.3], 0.0, False), ([0.2, 0.5, 0.3], 0.25, True),
                                ([0.2, 0.5, 0.3], 5.0, False)], "p array<double>, r double, d boolean")
    out = R.project_distribution(df, "p", "r", "d", 0.5, [-1.0, 0.0, 1.0]).collect()
    assert out[0]["target"] == pytest.approx([0.1, 0.75, 0.15])
    assert out[1]["target"] == pytest.approx([0.0, 0.75, 0.25])
    assert out[2]["target"] == pytest.approx([0.0, 0.0, 1.0])


def test_forms_and_board_upserts(spark):
    # Made-up form posts for the test.
    posts = spark.createDataFrame([
        (1, "issue=a+b&metadata=new"),
        (2, "key=9&issue=c&metadata=existing"),
        (3, "metadata=new&issue=x%26y&issue=z%26w"),
        (4, "issue=ignored"),
        (5, "key=zz&metadata=existing"),
    ], "seq long, body string")
    forms = posts.select("seq", MSG.decode_form("body").alias("f")).select("seq", "f.*")
    f3 = forms.where("seq = 3").first()
    assert f3["issue"] == "z&w" and f3["key"] == -1
    assert forms.where("seq = 5").first()["key"] is None
    board = spark.createDataFrame([(1, "s1", "Assigned", "A"), (2, "s2", "Unassigned", "")],
                                  "key int, issue string, status string, assignee string")
    final = {r["key"]: r["issue"] for r in I.apply_posts(board, forms).collect()}
    assert final == {1: "s1", 2: "s2", 3: "a b", 9: "c", 10: "z&w"}


def test_request_parts(spark):
    # Made-up captured requests for the test.
    reqs = spark.createDataFrame([
        ("POST /submit HTTP/1.1\r\nHost: h\r\nContent-Length: 5\r\n\r\nkey=1xyz",),
        ("GET / HTTP/1.1\r\nHost: h\r\n\r\n",),
        ("BROKEN\r\n\r\nbody",),
    ], "request string")
    rows = reqs.select(MSG.request_parts("request").alias("r")).select("r.*").collect()
    assert tuple(rows[0]) == ("POST", "HTTP/1.1", 5, "key=1", 302)
    assert tuple(rows[1]) == ("GET", "HTTP/1.1", None, "", 200)
    assert tuple(rows[2]) == (None, None, None, "", 200)


def test_read_pgn_files_and_matrix(spark, tmp_path):
    # Made-up PGN file with two games for the test.
    pgn = '[Event "A"]\n[White "x"]\n\n1. e4 e5 1-0\n\n[Event "B"]\n[White "y"]\n\n1. d4 *\n'
    (tmp_path / "g.pgn").write_text(pgn)
    from kelpie.sources.files import read_matrix, read_pgn_files
    rows = read_pgn_files(spark, str(tmp_path / "g.pgn")).orderBy("file_pos").collect()
    assert [r["file_pos"] for r in rows] == [1, 2]
    assert rows[0]["pgn"].startswith('[Event "A"]') and rows[1]["pgn"].startswith('[Event "B"]')
    (tmp_path / "m.txt").write_text(" 0.1  0.2\n\n0.3\tx\n")
    m = read_matrix(spark, str(tmp_path / "m.txt"), ["x", "y"]).collect()
    assert [tuple(r) for r in m] == [(0.1, 0.2), (0.3, None)]


def test_metrics(spark):
    from kelpie.operators.metrics import classification_metrics, tolerance_accuracy
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.5)], "y double, prediction double")
    assert tolerance_accuracy(df, "y") == 0.5
    lp = spark.createDataFrame([(0, [math.log(0.6), math.log(0.4)]), (1, [math.log(0.5), math.log(0.5)])],
                               "y int, lp array<double>")
    m = classification_metrics(lp, "y", "lp")
    assert m["accuracy"] == 0.5 and m["nll"] == pytest.approx(-(math.log(0.6) + math.log(0.5)) / 2)


def test_refreshed_players_written_as_new_version(spark, sf001, tmp_path):
    from kelpie.plans import loader as L
    wh = L.load_warehouse(spark, sf001, str(tmp_path / "wh"))
    before = wh.read("Players").count()
    path = L.refresh_players_version(spark, wh, sf001)
    assert spark.read.parquet(path).count() == before and wh.read("Players").count() == before


def test_very_long_episodes_keep_returns_and_advantages(spark):
    steps = 50_000
    log = spark.range(steps).select(
        F.lit(1).alias("episode_id"), F.col("id").cast("int").alias("step"), (F.col("id") % 7 - 2.0).alias("reward"),
        F.when(F.col("id") != 30_000, F.col("id") % 5 - 1.0).alias("delta"))
    returns = {r.step: r.return_raw for r in R.discounted_returns(log, F.lit(0.95)).select("step", "return_raw").collect()}
    advantages = {r.step: r.advantage for r in R.gae(log, 0.99, 0.95).select("step", "advantage").collect()}
    assert len(returns) == steps and len(advantages) == steps - 1
    total = chain = 0.0
    for t in reversed(range(steps)):
        total = t % 7 - 2.0 + 0.95 * total
        assert returns[t] == pytest.approx(total, abs=1e-9)
        chain = 0.0 if t == 30_000 else t % 5 - 1.0 + 0.99 * 0.95 * chain
        assert t == 30_000 or advantages[t] == pytest.approx(chain, abs=1e-9)
