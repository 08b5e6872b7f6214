"""Reports on small tables made up for the test."""

import datetime as dt
import json
import math
import os

from kelpie.plans import agents, chess

API = "https://api.example/pub"
WEB = "https://chess.example"


def _tables(spark, folder):
    day = dt.datetime(2024, 5, 1)
    bodies = [
        ("player", f"{API}/player/ann", {"player_id": 1, "username": "Ann"}),
        ("player", f"{API}/player/bob", {"player_id": 2, "username": "bob"}),
        ("player", f"{API}/player/bobby", {"player_id": 2, "username": "bobby"}),
        ("club", f"{API}/club/rooks", {"club_id": 7, "name": "Rooks", "url": f"{WEB}/club/rooks"}),
        ("clubs", f"{API}/player/ann/clubs", {"clubs": [{"@id": f"{WEB}/club/rooks"}, {"@id": f"{WEB}/club/lost"},
                                                        {"@id": f"{WEB}/club/lost"}, {"name": "no id"}]}),
        ("clubs", f"{API}/player/Zed/clubs", {"clubs": [{"@id": f"{WEB}/club/rooks"}, {"@id": f"{WEB}/club/lost"}]}),
    ]
    docs = [(i, kind, url, day + dt.timedelta(hours=i), 200, json.dumps(b)) for i, (kind, url, b) in enumerate(bodies)]
    spark.createDataFrame(docs, "doc_id long, kind string, url string, fetched_at timestamp_ntz, status int, body string"
                          ).write.parquet(f"{folder}/api_docs.parquet")
    spark.createDataFrame([], "country_code string, url string, fetched_at timestamp_ntz, body string"
                          ).write.parquet(f"{folder}/country_docs.parquet")

    def game(white, black, *skip):
        tags = {"White": white, "Black": black, "Result": "1-0", "Date": "2024.05.01", "EndTime": "1:02:03 GMT", "TimeControl": "60"}
        return "\n".join(f'[{k} "{v}"]' for k, v in tags.items() if k not in skip) + "\n\n1. e4 e5 1-0"

    games = [game("Ann", "bobby"), game("Eve", "ann"), game("EVE", "Max"), game("Eve", "ann", "Date")]
    rows = [(i, "a.pgn", i, f"{WEB}/tournament/gone", day, text) for i, text in enumerate(games)]
    spark.createDataFrame(rows, "record_id long, source_file string, file_pos int, tournament_url string, landed_at timestamp_ntz, pgn string"
                          ).write.parquet(f"{folder}/game_texts.parquet")


def test_key_check_names_every_broken_key(spark, tmp_path):
    _tables(spark, tmp_path)
    found = {(r.constraint_name, r.value): r.rows for r in chess.warehouse_key_check(spark, str(tmp_path)).collect()}
    assert found == {
        ("FK_GamesWhitePlayerId", "eve"): 2, ("FK_GamesBlackPlayerId", "max"): 1,
        ("FK_TournamentGamesURLId", f"{WEB}/tournament/gone"): 1,
        ("FK_PlayersClubsPlayersId", "zed"): 2, ("FK_PlayersClubsClubsId", "lost"): 2, ("PK_Players", "2"): 2}


def test_action_log_prob_of_both_policies(spark, data_root):
    rows = agents.action_log_prob(spark, os.path.join(data_root, "odd")).collect()
    assert {r.kind for r in rows} == {"categorical", "gaussian"}
    assert len({(r.episode_id, r.step) for r in rows}) == len(rows)
    assert all(r.log_prob is None or math.isfinite(r.log_prob) for r in rows)
    assert all(r.log_prob <= 1e-12 for r in rows if r.kind == "categorical")
