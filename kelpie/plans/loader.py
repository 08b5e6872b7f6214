"""The whole warehouse load: landed documents and game texts into the seven
warehouse tables, written in foreign-key order, plus XML export.

Tables are Parquet folders under a warehouse root.  Loading inserts only
rows whose primary key is not stored yet (the first write wins), and new
games continue after the largest stored id, so a rerun on the same input
changes nothing.  Accepted records are logged first, and the game tables are
filled from that log: a load that was stopped half-way is completed by the next.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelpie.plans import warehouse as W
from kelpie.session import materialize, scratch_dir
from kelpie.sources import xml as X
from kelpie.sources.tables import _is_directory, read_table

SCHEMAS = {
    "Tournaments": ("url_id string, name string, time_control string, time_class string, type string, "
                    "is_rated boolean, is_official boolean"),
    "Players": ("player_id string, username string, name string, title string, country string, fide int, "
                "daily_rating int, rapid_rating int, blitz_rating int, bullet_rating int"),
    "Clubs": "club_id string, name string, country string, url string",
    "PlayersClubs": "player_id string, club_id string",
    "Games": ("game_id bigint, white_player_id string, black_player_id string, game_date timestamp_ntz, "
              "time_class string, time_control string, result string"),
    "GameTurns": "game_id bigint, turn int, white_move string, black_move string",
    "TournamentGames": "game_id bigint, url_id string",
    "AcceptedGames": ("game_id bigint, white_player_id string, black_player_id string, game_date timestamp_ntz, "
                      "landed_at timestamp_ntz, source_file string, file_pos int, record_id bigint, tournament_url string, "
                      "time_control string, time_class string, result string, moves array<string>"),
    "GameRejects": "record_id bigint, source_file string, file_pos int, reason string",
}
KEYS = {"Tournaments": ["url_id"], "Players": ["player_id"], "Clubs": ["club_id"],
        "PlayersClubs": ["player_id", "club_id"], "Games": ["game_id"], "GameTurns": ["game_id", "turn"],
        "TournamentGames": ["game_id"], "AcceptedGames": ["game_id"], "GameRejects": ["record_id"]}
LOAD_ORDER = ["Tournaments", "Players", "Clubs", "PlayersClubs", "Games", "GameTurns", "TournamentGames"]


def columns(table: str) -> list[str]:
    return [c.split(" ")[0] for c in SCHEMAS[table].split(", ")]


# XML group tag, row tag and element names (the DDL's column names) per table.
XML_TAGS = {
    "Players": ("Player", {"player_id": "PlayerId", "username": "Username", "name": "Name", "title": "Title",
                           "country": "Country", "fide": "FIDE", "daily_rating": "DailyRating",
                           "rapid_rating": "RapidRating", "blitz_rating": "BlitzRating",
                           "bullet_rating": "BulletRating"}),
    "Clubs": ("Club", {"club_id": "ClubId", "name": "Name", "country": "Country", "url": "URL"}),
    "Games": ("Game", {"game_id": "GameId", "white_player_id": "WhitePlayerId",
                       "black_player_id": "BlackPlayerId", "game_date": "Date", "time_class": "TimeClass",
                       "time_control": "TimeControl", "result": "Result"}),
    "Tournaments": ("Tournament", {"url_id": "URLId", "name": "Name", "time_control": "TimeControl",
                                   "time_class": "TimeClass", "type": "Type", "is_rated": "IsRated",
                                   "is_official": "IsOfficial"}),
    "GameTurns": ("Turn", {"game_id": "GameId", "turn": "Turn", "white_move": "WhiteMove",
                           "black_move": "BlackMove"}),
    "PlayersClubs": ("PlayerClub", {"player_id": "PlayerId", "club_id": "ClubId"}),
    "TournamentGames": ("TournamentGame", {"game_id": "GameId", "url_id": "URLId"}),
}


class Warehouse:
    """The warehouse tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def create(self) -> None:
        """Creates every table that does not exist yet, empty, with its schema."""
        for table, schema in SCHEMAS.items():
            if not _is_directory(self.spark, self.path(table)):
                self.spark.createDataFrame([], schema).write.parquet(self.path(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))

    def insert_ignore(self, table: str, rows: DataFrame) -> None:
        """Appends rows whose key is not stored; within the batch the first
        row per key is kept.  Spark writes the new rows to new files, so the
        stored ones stay readable throughout."""
        keys = KEYS[table]
        new = (rows.select(*columns(table)).dropDuplicates(keys)
               .join(self.read(table).select(*keys), keys, "left_anti"))
        new.write.mode("append").parquet(self.path(table))


def parsed_records(records: DataFrame, players: DataFrame) -> DataFrame:
    """Game records with players and reject reason, written once: the games and
    the rejects both read them, and parsing is the larger part of a load."""
    return materialize(W.classify_records(W.game_records(records), players), "game-records")


def load_warehouse(spark: SparkSession, tables_dir: str, root: str) -> Warehouse:
    """Loads everything in foreign-key order and returns the warehouse."""
    wh = Warehouse(spark, root)
    wh.create()
    api = read_table(spark, tables_dir, "api_docs")
    countries = read_table(spark, tables_dir, "country_docs")
    wh.insert_ignore("Tournaments", W.tournaments(api))
    players = W.players(api, countries, keep_profile_url=True)
    wh.insert_ignore("Players", players)
    clubs = W.clubs(api, countries)
    wh.insert_ignore("Clubs", clubs)
    members = W.player_clubs(api, players, clubs)
    wh.insert_ignore("PlayersClubs", members.join(wh.read("Players").select("player_id"), "player_id", "left_semi")
                     .join(wh.read("Clubs").select("club_id"), "club_id", "left_semi"))
    log = wh.read("AcceptedGames")
    start = log.agg(F.coalesce(F.max("game_id"), F.lit(0))).first()[0]
    records = read_table(spark, tables_dir, "game_texts").join(log.select("record_id"), "record_id", "left_anti")
    load = W.number_games(parsed_records(records, wh.read("Players")), wh.read("Tournaments"), start_id=int(start), stored=log)
    wh.insert_ignore("AcceptedGames", load.accepted)
    games = wh.read("AcceptedGames")
    wh.insert_ignore("Games", games)
    wh.insert_ignore("GameTurns", games.select("game_id", F.inline(W.C.pair_turns(F.col("moves")))))
    links = (games.where(F.col("tournament_url").isNotNull())
             .select("game_id", F.col("tournament_url").alias("url_id"))
             .join(wh.read("Tournaments").select("url_id"), "url_id", "left_semi"))
    wh.insert_ignore("TournamentGames", links)
    wh.insert_ignore("GameRejects", load.rejects)
    return wh


def load_chess_warehouse(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Runs the load job; one row per written table with its row count."""
    wh = load_warehouse(spark, tables_dir, root or scratch_dir(spark, "warehouse"))
    counts = [(t, wh.read(t).count()) for t in LOAD_ORDER]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def export_tables(spark: SparkSession, wh: Warehouse, out_dir: str) -> DataFrame:
    """Writes every table as XML under ``<out_dir>/Chess/<Group>`` and
    returns one row per exported row: group and element text."""
    parts = []
    for table, (row_tag, names) in XML_TAGS.items():
        ready = X.xml_ready(wh.read(table), names)
        X.write_xml(ready, f"{out_dir}/{X.ROOT_TAG}/{table}", table, row_tag)
        parts.append(ready.select(F.lit(table).alias("group"), X.row_elements(ready, row_tag).alias("element")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def export_warehouse_xml(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads the warehouse and exports all seven tables as XML."""
    root = scratch_dir(spark, "warehouse")
    wh = load_warehouse(spark, tables_dir, f"{root}/tables")
    return export_tables(spark, wh, f"{root}/xml")


def refresh_players_version(spark: SparkSession, wh: Warehouse, tables_dir: str) -> str:
    """Applies every stats document to the stored Players and writes the
    result as a new table version next to the old one, which stays
    readable; returns the new version's path.  Parquet tables are not
    updated in place."""
    from kelpie.plans.chess import refresh_ratings
    api = read_table(spark, tables_dir, "api_docs")
    path = f"{wh.root}/Players_versions/{uuid.uuid4().hex[:12]}"
    refresh_ratings(wh.read("Players"), api).write.parquet(path)
    return path
