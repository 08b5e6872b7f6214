"""Input that is cut, nested or malformed in unusual ways (all rows made up here)."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows
from kelpie.functions import chess as C
from kelpie.functions.arrays import log_softmax, softmax
from kelpie.functions.messages import is_json_object
from kelpie.operators.prep import oversample
from kelpie.plans import issues
from kelpie.plans.images import normalize_image_channels
from kelpie.sources.tables import read_table
from kelpie.streaming.issues import run_board_stream


def test_board_does_not_depend_on_the_order_of_files(spark, data_root):
    odd = os.path.join(data_root, "odd")
    posts = read_table(spark, odd, "issue_posts")
    folder = tempfile.mkdtemp(prefix="late-posts-")
    for i in range(4):  # late posts in nearly every file
        path = os.path.join(folder, f"part-{i}")
        posts.where(F.pmod(F.xxhash64("seq"), F.lit(4)) == i).coalesce(1).write.parquet(path)
    board = run_board_stream(spark, odd, posts_path=folder + "/*/*.parquet", max_files_per_trigger=1)
    assert_same_rows(board.collect(), issues.final_board(spark, odd).select(*board.columns).collect())


def test_variations_of_any_depth_leave_only_the_main_line(spark):
    nested = "1. e4 " + "(1. d4 " * 40 + ")" * 40 + " e5 (1... c5) 2. Nf3 {a (comment)} *"
    row = spark.createDataFrame([(nested,)], "t string").select(
        C.main_line_moves(C.movetext_tokens(C.strip_comments_and_variations("t"))).alias("m")).first()
    assert row.m == ["e4", "e5", "Nf3"]


@pytest.mark.parametrize("text, valid", [
    ('{"a": 1}', True), (' {"a": {"b": []}} ', True), ("{}", True), ('{"a":1} xyz', False), ('{"a":1}}', False),
    ('{"a":1}]', False), ('{"a":1},{"b":2}', False), ('{"a":1},"w":{"b":2}', False), ("[1]", False), ("", False), (None, False)])
def test_only_whole_json_objects_count(spark, text, valid):
    row = spark.createDataFrame([(text,)], "t string").select(F.coalesce(is_json_object("t"), F.lit(False)).alias("v")).first()
    assert row.v is valid


def test_oversampling_needs_two_classes(spark):
    rows = spark.createDataFrame([(1, 0), (2, 1), (3, 2)], "k long, label int")
    with pytest.raises(ValueError, match="3 classes"):
        oversample(rows, "k", "label", seed=1)


def test_softmax_of_large_scores(spark):
    row = spark.createDataFrame([([1000.0, 1000.0],)], "a array<double>").select(
        softmax("a").alias("p"), log_softmax("a").alias("l")).first()
    assert row.p == pytest.approx([0.5, 0.5]) and row.l == pytest.approx([-0.6931471805599453] * 2)


def test_whole_pictures_are_scaled(spark, sf001):
    pictures = read_table(spark, sf001, "images")
    got = normalize_image_channels(spark, sf001)
    assert got.count() == pictures.where(F.size("pixels") == 3072).count()
    worst = got.join(pictures.select("image_id", "pixels"), "image_id").select(
        F.array_max(F.zip_with("normalized", "pixels", lambda n, p: F.abs(n - (p / 127.5 - 1)))).alias("d"))
    assert worst.agg(F.max("d")).first()[0] < 1e-9
