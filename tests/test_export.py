"""Warehouse load and XML export on a few rows."""

from pyspark.sql import functions as F

from kelpie.plans import loader
from kelpie.sources import xml


def test_records_are_parsed_once_for_games_and_rejects(spark):
    pgn = '[White "Ann"]\n[Black "Bob"]\n[TimeControl "60"]\n[Date "2024.01.02"]\n[EndTime "10:00:00 UTC"]\n[Result "1-0"]\n\n1. e4 e5 1-0'
    records = spark.createDataFrame([(1, "a.pgn", 1, None, pgn), (2, "a.pgn", 2, None, "1. e4")],
                                    "record_id long, source_file string, file_pos int, tournament_url string, pgn string")
    players = spark.createDataFrame([("1", "ann"), ("2", "bob")], "player_id string, username string")
    parsed = loader.parsed_records(records.withColumn("landed_at", F.lit("2024-01-03").cast("timestamp_ntz")), players)
    assert {r.record_id: r.reason for r in parsed.collect()} == {1: None, 2: "missing_tag"}
    plan = parsed._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "regexp" not in plan


def test_only_text_is_escaped(spark):
    rows = spark.createDataFrame([("a > b <c> & d>", None)], "Name string, Title string")
    text = rows.select(xml.row_elements(rows, "Player")).first()[0]
    assert "<Name>a &gt; b &lt;c&gt; &amp; d&gt;</Name>" in text and "<Title>NULL</Title>" in text and text.endswith("</Player>")
