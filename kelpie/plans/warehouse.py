"""The chess match warehouse: landed documents and game texts into the seven
tables Tournaments, Players, Clubs, PlayersClubs, Games, GameTurns and
TournamentGames.

Each builder takes DataFrames and returns a DataFrame; nothing is collected.
Games are numbered in load order with a range-partitioned scan, so one busy
tournament or a group of re-landed copies never lands in a single task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelpie.functions import chess as C
from kelpie.operators.scan import assign_ids
from kelpie.session import materialize
from kelpie.sources import documents as D

LOAD_ORDER = ["landed_at", "source_file", "file_pos", "record_id"]
TAGS = {"white": "White", "black": "Black", "time_control_tag": "TimeControl",
        "date_tag": "Date", "end_time_tag": "EndTime", "result_tag": "Result"}


def tournament_documents(api_docs: DataFrame) -> DataFrame:
    """The latest usable document of each request url (``doc_url``), as a row
    of the Tournaments table.

    Documents without a ``settings`` object, or with a missing or empty url
    or name, are rejected; ``is_official`` defaults to false.
    """
    latest = D.latest_per(D.usable(api_docs, "tournament").select(
        "url", "fetched_at", "doc_id", "body"), "url")
    body = F.from_json("body", D.TOURNAMENT_SCHEMA)
    parsed = latest.select("url", "fetched_at", "doc_id", body.alias("b"))
    settings = F.from_json("b.settings", D.SETTINGS_SCHEMA)
    return (parsed.where(D.is_json_object("b.settings"))
            .select(F.col("url").alias("doc_url"), "fetched_at", "doc_id",
                    F.col("b.url").alias("url_id"), F.col("b.name").alias("name"),
                    settings.alias("s"))
            .where(C.null_if_empty("url_id").isNotNull() & C.null_if_empty("name").isNotNull())
            .select("doc_url", "url_id", "name",
                    C.null_if_empty("s.time_control").alias("time_control"),
                    C.null_if_empty("s.time_class").alias("time_class"),
                    C.null_if_empty("s.type").alias("type"),
                    F.col("s.is_rated").try_cast("boolean").alias("is_rated"),
                    F.coalesce(F.col("s.is_official").try_cast("boolean"), F.lit(False))
                    .alias("is_official"),
                    "fetched_at", "doc_id"))


def tournaments(api_docs: DataFrame) -> DataFrame:
    """One row per tournament from its latest usable document."""
    return D.latest_per(tournament_documents(api_docs), "url_id").select(
        "url_id", "name", "time_control", "time_class", "type", "is_rated", "is_official")


def _latest_stats(api_docs: DataFrame) -> DataFrame:
    stats = D.latest_per(D.usable(api_docs, "stats").select("url", "fetched_at", "doc_id", "body"),
                         "url")
    body = F.from_json("body", D.STATS_SCHEMA)
    return stats.select(
        F.col("url").alias("stats_url"),
        *[F.nullif(body[f"chess_{c}"]["last"]["rating"].try_cast("int"), F.lit(0))
          .alias(f"{c}_rating") for c in D.RATING_CLASSES])


def profile_documents(api_docs: DataFrame) -> DataFrame:
    """The latest usable profile of each request url (``profile_url``)."""
    profiles = D.usable(api_docs, "player").select(
        "url", "fetched_at", "doc_id", F.from_json("body", D.PLAYER_SCHEMA).alias("b"))
    latest = D.latest_per(profiles.where(F.col("b.player_id").isNotNull()), "url")
    return latest.select(
        D.decimal_text(F.col("b.player_id")).alias("player_id"),
        F.lower("b.username").alias("username"),
        C.null_if_empty("b.name").alias("name"),
        C.null_if_empty("b.title").alias("title"),
        F.col("b.country").alias("country_url"),
        F.nullif(F.col("b.fide").try_cast("int"), F.lit(0)).alias("fide"),
        F.col("url").alias("profile_url"), "fetched_at", "doc_id")


def players(api_docs: DataFrame, country_docs: DataFrame, *, keep_profile_url: bool = False) -> DataFrame:
    """Latest profile per player with country name and the latest ratings.

    ``keep_profile_url`` adds the request url of the kept profile, the key
    of a player's stats and club-list documents.
    """
    one = D.latest_per(profile_documents(api_docs), "player_id")
    countries = D.country_names(country_docs)
    with_country = one.join(countries, "country_url", "left")
    stats = _latest_stats(api_docs)
    out = with_country.join(stats, F.concat(F.col("profile_url"), F.lit("/stats")) == F.col("stats_url"),
                            "left")
    cols = ["player_id", "username", "name", "title",
            F.col("country_name").alias("country"), "fide",
            "daily_rating", "rapid_rating", "blitz_rating", "bullet_rating"]
    if keep_profile_url:
        cols.append("profile_url")
    return out.select(*cols)


def club_documents(api_docs: DataFrame) -> DataFrame:
    """The latest usable club document of each request url (``doc_url``)."""
    docs = D.usable(api_docs, "club").select(
        "url", "fetched_at", "doc_id", F.from_json("body", D.CLUB_SCHEMA).alias("b"))
    docs = docs.where(F.col("b.club_id").isNotNull() & C.null_if_empty("b.name").isNotNull())
    latest = D.latest_per(docs, "url")
    return latest.select(
        D.decimal_text(F.col("b.club_id")).alias("club_id"), F.col("b.name").alias("name"),
        C.null_if_empty("b.country").alias("country_url"), F.col("b.url").alias("web_url"),
        F.col("url").alias("doc_url"), "fetched_at", "doc_id")


def clubs(api_docs: DataFrame, country_docs: DataFrame, *, keep_doc_url: bool = False) -> DataFrame:
    """One row per club from its latest club document."""
    one = D.latest_per(club_documents(api_docs), "club_id")
    out = one.join(D.country_names(country_docs), "country_url", "left")
    cols = ["club_id", "name",
            F.when(F.col("country_url").isNull(), F.lit("")).otherwise(F.col("country_name"))
            .alias("country"),
            F.col("web_url").alias("url")]
    if keep_doc_url:
        cols.append("doc_url")
    return out.select(*cols)


def club_slugs(api_docs: DataFrame, club_table: DataFrame) -> DataFrame:
    """Club slug (last segment of a club document url) to club_id, for
    clubs present in ``club_table``."""
    slugs = club_documents(api_docs).select(
        F.regexp_extract("doc_url", r"/club/([^/]+)$", 1).alias("slug"), "club_id")
    return (slugs.where(F.col("slug") != "")
            .join(club_table.select("club_id"), "club_id", "left_semi").distinct())


def club_list_entries(api_docs: DataFrame) -> DataFrame:
    """(owner_url, slug) of every entry in each player's latest club list."""
    lists = D.latest_per(D.usable(api_docs, "clubs").select("url", "fetched_at", "doc_id", "body"), "url")
    members = lists.select(
        F.regexp_replace("url", "/clubs$", "").alias("owner_url"),
        F.explode(F.from_json("body", D.CLUB_LIST_SCHEMA)["clubs"]).alias("c"))
    return members.select("owner_url", C.url_slug(F.col("c.`@id`")).alias("slug"))


def player_clubs(api_docs: DataFrame, player_table: DataFrame, club_table: DataFrame) -> DataFrame:
    """Memberships from each player's latest club-list document.

    ``player_table`` must carry ``profile_url`` (see ``players``).
    """
    owners = player_table.select("player_id", F.col("profile_url").alias("owner_url"))
    return (club_list_entries(api_docs).join(owners, "owner_url")
            .join(club_slugs(api_docs, club_table), "slug")
            .select("player_id", "club_id").distinct())


def game_records(game_texts: DataFrame) -> DataFrame:
    """Game records with their tags (lower-cased), main-line moves and
    whether the movetext opens with a black move number."""
    tokens = C.movetext_tokens(C.strip_comments_and_variations(C.strip_tag_pairs("pgn")))
    parsed = game_texts.select(
        "record_id", "source_file", "file_pos", "tournament_url", "landed_at",
        *[F.lower(C.pgn_tag("pgn", tag)).alias(name) for name, tag in TAGS.items()],
        tokens.alias("tokens"))
    return (parsed
            .withColumn("black_first", C.starts_with_black(F.col("tokens")))
            .withColumn("moves", C.main_line_moves(F.col("tokens")))
            .drop("tokens"))


@dataclass
class GameLoad:
    """Result of loading game records: the three game tables and rejects."""
    games: DataFrame
    turns: DataFrame | None  # only with moves
    links: DataFrame
    rejects: DataFrame
    accepted: DataFrame


def username_index(player_table: DataFrame) -> DataFrame:
    """Lower-cased username to player id; the smallest id (as text) wins
    when a name matches several players."""
    return (player_table.where(F.col("username").isNotNull())
            .groupBy(F.lower("username").alias("uname"))
            .agg(F.min("player_id").alias("pid")))


def classify_records(records: DataFrame, player_table: DataFrame) -> DataFrame:
    """Adds resolved player ids, game fields and the first failing check
    ('missing_tag', 'unknown_player', 'black_first') as ``reason``."""
    names = username_index(player_table)
    w = names.select(F.col("uname").alias("_wn"), F.col("pid").alias("white_player_id"))
    b = names.select(F.col("uname").alias("_bn"), F.col("pid").alias("black_player_id"))
    joined = (records.join(w, records["white"] == w["_wn"], "left")
              .join(b, records["black"] == b["_bn"], "left").drop("_wn", "_bn"))
    missing = F.lit(False)
    for name in TAGS:
        missing = missing | F.col(name).isNull()
    reason = (F.when(missing, F.lit("missing_tag"))
              .when(F.col("white_player_id").isNull() | F.col("black_player_id").isNull(),
                    F.lit("unknown_player"))
              .when(F.col("black_first"), F.lit("black_first")))
    return (joined.withColumn("reason", reason)
            .withColumn("game_date", C.game_timestamp("date_tag", "end_time_tag"))
            .withColumn("time_control", F.col("time_control_tag"))
            .withColumn("time_class", C.time_class("time_control_tag"))
            .withColumn("result", C.encode_result("result_tag")))


GAME_KEY = ("white_player_id", "black_player_id", "game_date")


def first_of_each_game(candidates: DataFrame) -> DataFrame:
    """Keeps the earliest record (load order) of each (white, black, date).

    An aggregation with ``min`` of the load-order struct: partial
    aggregation collapses a large group of re-landed copies before the
    shuffle.
    """
    keep = ["landed_at", "source_file", "file_pos", "record_id", "tournament_url",
            "time_control", "time_class", "result", *(["moves"] if "moves" in candidates.columns else [])]
    first = candidates.groupBy("white_player_id", "black_player_id", "game_date").agg(
        F.min(F.struct(*keep)).alias("_first"))
    return first.select("white_player_id", "black_player_id", "game_date", "_first.*")


def load_games(game_texts: DataFrame, player_table: DataFrame, tournament_table: DataFrame,
               *, start_id: int = 0, stored: DataFrame | None = None, moves: bool = True) -> GameLoad:
    """Turns game records into Games, GameTurns and TournamentGames rows.

    Without ``moves`` they are neither parsed nor written, and there are no
    turns.  For ``start_id`` and ``stored`` see ``number_games``.
    """
    records = game_records(game_texts)
    classified = classify_records(records if moves else records.drop("moves"), player_table)
    return number_games(classified, tournament_table, start_id=start_id, stored=stored)


def number_games(classified: DataFrame, tournament_table: DataFrame,
                 *, start_id: int = 0, stored: DataFrame | None = None) -> GameLoad:
    """Accepts the first record of each game and numbers the games in load order.

    ``stored`` (optional) holds games already in the warehouse: records of
    the same (white, black, date) are skipped as duplicates, and new ids
    continue after ``start_id``.
    """
    failed = classified.where(F.col("reason").isNotNull())
    candidates = classified.where(F.col("reason").isNull())
    if stored is not None:
        known = stored.select(*[F.col(c).alias(f"_stored_{c}") for c in GAME_KEY])
        same = [F.col(c).eqNullSafe(F.col(f"_stored_{c}")) for c in GAME_KEY]  # a game may have no date
        candidates = candidates.join(known, same, "left_anti")
    winners = materialize(first_of_each_game(candidates), "accepted-games")
    numbered = assign_ids(winners, LOAD_ORDER, "game_id", start=start_id)
    duplicates = (classified.where(F.col("reason").isNull())
                  .join(winners.select("record_id"), "record_id", "left_anti")
                  .withColumn("reason", F.lit("duplicate")))
    rejects = (failed.select("record_id", "source_file", "file_pos", "reason")
               .unionByName(duplicates.select("record_id", "source_file", "file_pos", "reason")))
    games = numbered.select("game_id", "white_player_id", "black_player_id", "game_date",
                            "time_class", "time_control", "result")
    turns = numbered.select("game_id", F.inline(C.pair_turns(F.col("moves")))) if "moves" in numbered.columns else None
    links = (numbered.where(F.col("tournament_url").isNotNull())
             .select("game_id", F.col("tournament_url").alias("url_id"))
             .join(tournament_table.select("url_id"), "url_id", "left_semi")
             .select("game_id", "url_id"))
    return GameLoad(games=games, turns=turns, links=links, rejects=rejects, accepted=numbered)


def movetext(turn_table: DataFrame, game_table: DataFrame) -> DataFrame:
    """Movetext rebuilt from turns: ``1. e4 e5 2. Nf3 1-0``.

    Turns are gathered per game (a game's turns are few) and sorted; a null
    black move is left out and the result text is appended.  Games without
    turns give the result text alone.
    """
    per_game = turn_table.groupBy("game_id").agg(
        F.array_sort(F.collect_list(F.struct("turn", "white_move", "black_move"))).alias("t"))
    text = per_game.select("game_id", F.array_join(F.transform(
        "t", lambda x: F.concat_ws(" ", F.concat(x["turn"].cast("string"), F.lit(".")),
                                   x["white_move"], x["black_move"])), " ").alias("moves_text"))
    return (game_table.select("game_id", "result").join(text, "game_id", "left")
            .select("game_id", F.concat_ws(" ", "moves_text", C.decode_result("result"))
                    .alias("movetext")))
