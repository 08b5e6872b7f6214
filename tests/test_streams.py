"""Streams equal their batch twins whatever the batch cuts, and a rerun
from the same checkpoint changes nothing."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows
from kelpie.plans import chess, loader
from kelpie.plans import issues as I
from kelpie.plans import race as RC
from kelpie.plans import warehouse as W
from kelpie.sources.tables import read_table
from kelpie.streaming.games import run_game_ingest
from kelpie.streaming.issues import run_board_stream
from kelpie.streaming.race import run_active_clients, run_latest_states


def _cut(df, order, parts, folder):
    """Writes ``df`` as ``parts`` Parquet files in ``order`` (one per cut)."""
    n = df.count()
    rows = df.orderBy(*([order] if isinstance(order, str) else order)).collect()
    size = (n + parts - 1) // parts
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        if chunk:
            df.sparkSession.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(
                os.path.join(folder, f"part-{i:03d}"))
            os.utime(os.path.join(folder, f"part-{i:03d}"), (1000 + i, 1000 + i))
    return folder


def _flat_files(folder):
    """Moves nothing: returns a glob over the cut folders' files."""
    return folder + "/*/*.parquet"


def test_board_stream_equals_batch(spark, sf001):
    posts = read_table(spark, sf001, "issue_posts")
    folder = _cut(posts, "seq", 4, tempfile.mkdtemp(prefix="posts-"))
    work = tempfile.mkdtemp(prefix="board-")
    streamed = run_board_stream(spark, sf001, posts_path=_flat_files(folder), work_dir=work,
                                max_files_per_trigger=1).collect()
    batch = I.final_board(spark, sf001).collect()
    assert_same_rows(streamed, batch)
    again = run_board_stream(spark, sf001, posts_path=_flat_files(folder), work_dir=work).collect()
    assert_same_rows(again, batch)


@pytest.mark.parametrize("order", ["msg_id", ["ts", "msg_id"]], ids=["in order", "shuffled"])
def test_race_streams_equal_batch(spark, sf001, order):
    msgs = read_table(spark, sf001, "race_messages")
    folder = _cut(msgs, order, 3, tempfile.mkdtemp(prefix="race-"))
    latest = run_latest_states(spark, sf001, path=_flat_files(folder), work_dir=tempfile.mkdtemp(),
                               max_files_per_trigger=1).collect()
    batch_latest = RC.latest_states(RC.parse_states(msgs))
    assert_same_rows(latest, batch_latest.collect())
    active = run_active_clients(spark, sf001, path=_flat_files(folder), work_dir=tempfile.mkdtemp(),
                                max_files_per_trigger=1).collect()
    assert_same_rows(active, RC.active_client_table(msgs, batch_latest).collect())


@pytest.mark.parametrize("order", [W.LOAD_ORDER, ["file_pos", "record_id"]], ids=["in order", "shuffled"])
def test_game_ingest_stream_equals_batch(spark, sf001, order):
    texts = read_table(spark, sf001, "game_texts")
    folder = _cut(texts, order, 3, tempfile.mkdtemp(prefix="games-"))
    work = tempfile.mkdtemp(prefix="ingest-")
    tables = run_game_ingest(spark, sf001, path=_flat_files(folder), work_dir=work, max_files_per_trigger=1)
    assert_same_rows(tables.read(spark, "Games").collect(), chess.warehouse_games(spark, sf001).collect())
    assert_same_rows(tables.read(spark, "GameTurns").collect(), chess.warehouse_game_turns(spark, sf001).collect())
    rejects = tables.read(spark, "GameRejects").collect()
    assert_same_rows(rejects, chess.rejected_game_records(spark, sf001).collect())
    again = run_game_ingest(spark, sf001, path=_flat_files(folder), work_dir=work)
    assert again.read(spark, "Games").count() == tables.read(spark, "Games").count()


def test_second_load_changes_nothing_and_completes_a_stopped_one(spark, data_root, tmp_path):
    tables_dir = os.path.join(data_root, "odd")
    wh = loader.load_warehouse(spark, tables_dir, str(tmp_path / "whole"))
    first = {t: wh.read(t).collect() for t in loader.SCHEMAS}
    loader.load_warehouse(spark, tables_dir, wh.root)
    for table, rows in first.items():
        assert_same_rows(wh.read(table).collect(), rows)
    # A load that stopped after the log of accepted games
    stopped = loader.Warehouse(spark, str(tmp_path / "stopped"))
    stopped.create()
    stopped.insert_ignore("AcceptedGames", wh.read("AcceptedGames"))
    loader.load_warehouse(spark, tables_dir, stopped.root)
    for table in ("Games", "GameTurns", "TournamentGames"):
        assert_same_rows(stopped.read(table).collect(), first[table])
