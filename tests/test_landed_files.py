"""Readers of text files on small files made up here, read whole and in many parts."""

import math

import pytest

from kelpie.sources.files import read_games, read_matrix, read_titled_csv


@pytest.fixture(params=["128m", "40b"])
def parts(spark, request):
    """Reads files whole, then cut every 40 bytes."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", request.param)
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def test_games_of_files(spark, tmp_path, parts):
    (tmp_path / "a.pgn").write_bytes(
        b'exported by hand\r\nsee [Event "none"]\r\n\r\n[Event "One"]\r\n[White "Ann"]\r\n[White "Bo"]\r\n[Result ""]\r\n\r\n'
        b'1. e4 {he said [Event "x"] (here)}  e5\r\n\t(1... c5)\r\n[Black "no tag"]\r\n1-0\r\n\r\n'
        b'[Event "Two"]\r\n[Date "2024.01.02"]\r\n')
    (tmp_path / "b.pgn").write_bytes('﻿[Event "Drei"]\n[Black "Zoë "A" B"]\n\n\n1. d4 *\n\n[Event "broken\n1. c4'.encode())
    (tmp_path / "c.pgn").write_bytes(b"no game here\n")
    (tmp_path / "d.pgn").write_bytes(b"")
    found = {(r.source_file[-5:], r.game_no): r for r in read_games(spark, str(tmp_path)).collect()}
    assert set(found) == {("a.pgn", 1), ("a.pgn", 2), ("b.pgn", 1), ("b.pgn", 2)}
    one, two, three, four = (found[k] for k in sorted(found))
    assert (one.event, one.white, one.black, one.result) == ("One", "Ann", None, "")
    assert one.movetext == '1. e4 {he said [Event "x"] (here)} e5 (1... c5) [Black "no tag"] 1-0'
    assert (two.event, two.date, two.movetext) == ("Two", "2024.01.02", "")
    assert (three.event, three.black, three.movetext) == ("Drei", 'Zoë "A" B', "1. d4 *")
    assert (four.event, four.movetext) == (None, "1. c4")


def test_titled_csv(spark, tmp_path, parts):
    (tmp_path / "1.csv").write_text('id,x,note\nid,x,note\n1,0.1,"a, b"\n2,,\n\n3,NaN,c\n')
    (tmp_path / "2.csv").write_text("A long title, with commas, and 4,5,6\r\nnote,other,id\r\nd,9,4\r\ne,9,oops\r\n")
    (tmp_path / "3.csv").write_text("only a title\n")
    schema = spark.createDataFrame([], "id long, x double, note string").schema
    found = read_titled_csv(spark, str(tmp_path), schema)
    assert found.schema == schema
    rows = sorted(map(tuple, found.collect()), key=lambda r: (r[0] or 9))
    assert math.isnan(rows[2][1])
    assert [(i, note) for i, _, note in rows] == [(1, "a, b"), (2, None), (3, "c"), (4, "d"), (None, "e")]
    assert [x for _, x, _ in rows[:2]] == [0.1, None]


def test_last_numbers(spark, tmp_path):
    (tmp_path / "m.txt").write_text("  1 2 0.30000000000000004\n\n7\t8\t\t-1e-3 9 \nx\n")
    rows = read_matrix(spark, str(tmp_path), ["x", "y"], last=True).collect()
    assert [tuple(r) for r in rows] == [(2.0, 0.30000000000000004), (-0.001, 9.0), (None, None)]
