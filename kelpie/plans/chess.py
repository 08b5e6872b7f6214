"""Chess warehouse jobs over landed API documents and game texts.

Each public function takes ``(spark, tables_dir)``: ``tables_dir`` holds the
landed Parquet tables ``api_docs``, ``country_docs`` and ``game_texts``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kelpie.functions import chess as C
from kelpie.operators.ranking import rank_by_points, top_k_per_group
from kelpie.operators.ratings import rate_players
from kelpie.operators.scan import ordered_scan
from kelpie.plans import warehouse as W
from kelpie.session import materialize, scratch_dir
from kelpie.sources import documents as D
from kelpie.sources.tables import read_table
from kelpie.streaming.snapshots import SnapshotStore


def _api(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "api_docs")


def _countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "country_docs")


def warehouse_tournaments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tournaments table from the latest usable tournament documents."""
    return W.tournaments(_api(spark, tables_dir))


def warehouse_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players table: latest profile, country name and latest ratings."""
    return W.players(_api(spark, tables_dir), _countries(spark, tables_dir))


def warehouse_clubs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clubs table from the latest club documents."""
    return W.clubs(_api(spark, tables_dir), _countries(spark, tables_dir))


def warehouse_player_clubs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PlayersClubs table from each player's latest club list."""
    api, countries = _api(spark, tables_dir), _countries(spark, tables_dir)
    return W.player_clubs(api, W.players(api, countries, keep_profile_url=True),
                          W.clubs(api, countries))


def game_load(spark: SparkSession, tables_dir: str, moves: bool = False) -> W.GameLoad:
    """Loads every landed game record against the warehouse players; turns
    are there only with ``moves``."""
    api, countries = _api(spark, tables_dir), _countries(spark, tables_dir)
    return W.load_games(read_table(spark, tables_dir, "game_texts"),
                        W.players(api, countries), W.tournaments(api), moves=moves)


def warehouse_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games table: accepted records numbered in load order."""
    return game_load(spark, tables_dir).games


def warehouse_game_turns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GameTurns table: main-line moves of each accepted game, by full turn."""
    return game_load(spark, tables_dir, moves=True).turns


def warehouse_tournament_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TournamentGames table: each accepted game linked to its tournament."""
    return game_load(spark, tables_dir).links


def rejected_game_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Game records that create no game, with the first failing reason."""
    return game_load(spark, tables_dir).rejects


def api_doc_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed documents that cannot be used: failed requests and bad JSON."""
    return D.quarantine(_api(spark, tables_dir))


def time_control_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time class and usage count of each distinct (lower-cased) time control."""
    tags = read_table(spark, tables_dir, "game_texts").select(
        F.lower(C.pgn_tag("pgn", "TimeControl")).alias("time_control"))
    return (tags.where(F.col("time_control").isNotNull())
            .groupBy("time_control").agg(F.count(F.lit(1)).alias("records"))
            .select("time_control", C.time_class("time_control").alias("time_class"), "records"))


def _player_sides(games: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Each game twice: once from White's side, once from Black's."""
    white = games.select("game_id", "time_class", "result", *extra,
                         F.col("white_player_id").alias("player_id"), F.lit(True).alias("is_white"))
    black = games.select("game_id", "time_class", "result", *extra,
                         F.col("black_player_id").alias("player_id"), F.lit(False).alias("is_white"))
    sides = white.unionByName(black)
    won = (F.col("is_white") & (F.col("result") == "W")) | (~F.col("is_white") & (F.col("result") == "B"))
    lost = (F.col("is_white") & (F.col("result") == "B")) | (~F.col("is_white") & (F.col("result") == "W"))
    return (sides.withColumn("win", won.cast("int"))
            .withColumn("loss", lost.cast("int"))
            .withColumn("draw", (F.col("result") == "D").cast("int")))


def spent_times(games: DataFrame) -> DataFrame:
    """moves, mean_seconds and longest_seconds per player_id and time_class.

    ``games`` has the players' ids, time_class, time_control and ``clocks``, the
    seconds left after each move (White's first).  A move takes the player's
    clock before it, plus the increment, minus the clock after it; it counts if
    both are known.
    """
    added = F.coalesce(F.get(F.split("time_control", r"\+"), 1).try_cast("double"), F.lit(0.0))

    def of_side(first: int) -> Column:
        spent = F.transform("clocks", lambda c, i: F.when(i % 2 == first, F.get("clocks", i - 2) + F.col("added") - c))
        return F.filter(spent, lambda x: x.isNotNull())

    games = games.withColumn("added", added)
    sides = F.explode(F.array(F.struct(F.col("white_player_id").alias("player_id"), of_side(0).alias("spent")),
                              F.struct(F.col("black_player_id").alias("player_id"), of_side(1).alias("spent"))))
    per_game = games.select("time_class", sides.alias("s")).select(
        "time_class", "s.player_id", F.size("s.spent").alias("n"), F.array_max("s.spent").alias("longest"),
        F.aggregate("s.spent", F.lit(0.0), lambda a, x: a + x).alias("total"))
    return per_game.where("n > 0").groupBy("player_id", "time_class").agg(
        F.sum("n").alias("moves"), (F.sum("total") / F.sum("n")).alias("mean_seconds"), F.max("longest").alias("longest_seconds"))


def thinking_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time each player spends per move in each time class but daily."""
    games = game_load(spark, tables_dir).accepted.where("time_class != 'daily'").select(
        "record_id", "white_player_id", "black_player_id", "time_class", "time_control")
    texts = read_table(spark, tables_dir, "game_texts").select("record_id", C.clocks_of_moves("pgn").alias("clocks"))
    return spent_times(games.join(texts, "record_id"))


def performance_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All players rated on one scale from the results of the stored games."""
    score = F.when(F.col("result") == "W", 1.0).when(F.col("result") == "D", 0.5).otherwise(0.0)
    return rate_players(warehouse_games(spark, tables_dir).select(
        F.col("white_player_id").alias("white"), F.col("black_player_id").alias("black"), score.alias("score")))


def tournament_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tournament and player: games, wins, draws, losses, points and rank
    (1 + players of the tournament with strictly more points)."""
    load = game_load(spark, tables_dir)
    sides = _player_sides(load.links.join(load.games, "game_id"), ("url_id",))
    per_player = (sides.groupBy("url_id", "player_id")
                  .agg(F.count(F.lit(1)).alias("games"), F.sum("win").cast("long").alias("wins"),
                       F.sum("draw").cast("long").alias("draws"),
                       F.sum("loss").cast("long").alias("losses"))
                  .withColumn("points", F.col("wins") + F.col("draws") * 0.5))
    return rank_by_points(per_player, "url_id", "points", "rank").select(
        "url_id", "player_id", "games", "wins", "draws", "losses", "points", "rank")


def opening_first_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results of stored games grouped by White's first move."""
    load = game_load(spark, tables_dir, moves=True)
    first = load.turns.where(F.col("turn") == 1).select("game_id", F.col("white_move").alias("first_move"))
    agg = (first.join(load.games.select("game_id", "result"), "game_id")
           .groupBy("first_move")
           .agg(F.count(F.lit(1)).alias("games"),
                F.count_if(F.col("result") == "W").alias("white_wins"),
                F.count_if(F.col("result") == "D").alias("draws"),
                F.count_if(F.col("result") == "B").alias("black_wins")))
    return agg.withColumn("white_score", (F.col("white_wins") + F.col("draws") * 0.5) / F.col("games"))


def player_results_by_time_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Win, draw and loss record of each player per time class."""
    sides = _player_sides(warehouse_games(spark, tables_dir))
    agg = sides.groupBy("player_id", "time_class").agg(
        F.count(F.lit(1)).alias("games"), F.sum("win").cast("long").alias("wins"),
        F.sum("draw").cast("long").alias("draws"), F.sum("loss").cast("long").alias("losses"),
        F.count_if("is_white").alias("as_white"))
    return agg.withColumn("points", F.col("wins") + F.col("draws") * 0.5)


def tournament_game_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbered game list of every tournament with both players and result.

    Numbers come from a range-partitioned scan, so the busiest tournament
    is spread over many tasks.
    """
    api, countries = _api(spark, tables_dir), _countries(spark, tables_dir)
    player_table = W.players(api, countries)
    load = W.load_games(read_table(spark, tables_dir, "game_texts"), player_table, W.tournaments(api), moves=False)
    names = player_table.select("player_id", "username")
    white = names.select(F.col("player_id").alias("white_player_id"),
                         F.col("username").alias("white_username"))
    black = names.select(F.col("player_id").alias("black_player_id"),
                         F.col("username").alias("black_username"))
    linked = (load.links.join(load.games, "game_id")
              .join(white, "white_player_id").join(black, "black_player_id")
              .select("url_id", "game_id", "white_username", "black_username",
                      C.decode_result("result").alias("result_text")))
    numbered = ordered_scan(materialize(linked, "linked-games"), ["url_id"], ["game_id"], number="game_number")
    return numbered.select(
        "url_id", F.col("game_number").cast("int").alias("game_number"), "game_id",
        "white_username", "black_username", "result_text",
        F.format_string("Game %d: %s vs %s %s", F.col("game_number"), F.col("white_username"),
                        F.col("black_username"), F.col("result_text")).alias("label"))


def game_movetext(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movetext of every stored game rebuilt from its turns."""
    load = game_load(spark, tables_dir, moves=True)
    return W.movetext(load.turns, load.games)


BOARDS = ("daily", "rapid", "blitz", "bullet")


def rating_leaderboards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten players of each rating board (null and zero ratings left out),
    ties by username then player id."""
    p = warehouse_players(spark, tables_dir)
    boards = p.select("player_id", "username", "name", "title", F.inline(F.array(*[
        F.struct(F.lit(b).alias("board"), F.col(f"{b}_rating").alias("rating")) for b in BOARDS])))
    boards = boards.where(F.col("rating").isNotNull() & (F.col("rating") != 0))
    top = top_k_per_group(boards, ["board"], [F.col("rating").desc(), F.col("username").asc(),
                                               F.col("player_id").asc()], 10, "rank")
    return top.select("board", F.col("rank").cast("int").alias("rank"), "player_id", "username",
                      "name", "title", "rating")


def club_rosters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per club: members, rated members, mean blitz rating and the strongest
    blitz member (ties by username)."""
    api, countries = _api(spark, tables_dir), _countries(spark, tables_dir)
    player_table = W.players(api, countries, keep_profile_url=True)
    club_table = W.clubs(api, countries)
    members = (W.player_clubs(api, player_table, club_table)
               .join(player_table.select("player_id", "username", "blitz_rating"), "player_id", "left"))
    stats = members.groupBy("club_id").agg(
        F.count(F.lit(1)).alias("members"),
        F.count("blitz_rating").alias("rated_members"),
        F.avg("blitz_rating").alias("mean_blitz"),
        F.min(F.when(F.col("blitz_rating").isNotNull(),
                     F.struct((-F.col("blitz_rating")).alias("r"), F.col("username").alias("u"))))
        .alias("_top"))
    out = club_table.select("club_id", "name").join(stats, "club_id", "left")
    return out.select("club_id", "name",
                      F.coalesce("members", F.lit(0)).cast("long").alias("members"),
                      F.coalesce("rated_members", F.lit(0)).cast("long").alias("rated_members"),
                      "mean_blitz", F.col("_top.u").alias("top_username"))


def player_country_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players per country with titled count and rapid rating statistics."""
    p = warehouse_players(spark, tables_dir)
    return p.groupBy("country").agg(
        F.count(F.lit(1)).alias("players"), F.count("title").alias("titled"),
        F.count("rapid_rating").alias("rated"), F.avg("rapid_rating").alias("mean_rapid"),
        F.max("rapid_rating").alias("max_rapid"))


# Declared column lengths (characters) and not-null columns of the warehouse
# tables, by query column name.
COLUMN_LENGTHS = {
    "Players": {"username": 50, "name": 100, "title": 5, "country": 30},
    "Clubs": {"club_id": 100, "name": 100, "country": 30, "url": 150},
    "Tournaments": {"url_id": 150, "name": 50, "time_control": 10, "time_class": 8, "type": 20},
}
NOT_NULL = {"Players": ["username"], "Clubs": ["name"], "Tournaments": ["name"]}
ROW_KEYS = {"Players": "player_id", "Clubs": "club_id", "Tournaments": "url_id"}


def check_constraints(table: DataFrame, table_name: str) -> DataFrame:
    """Rows breaking declared lengths or not-null rules, one row per broken rule."""
    key = ROW_KEYS[table_name]
    checks = []
    for col, limit in COLUMN_LENGTHS[table_name].items():
        checks.append(F.when(F.char_length(col) > limit, F.struct(
            F.lit(col).alias("column_name"), F.lit("length").alias("rule"),
            F.char_length(col).cast("int").alias("actual_length"))))
    for col in NOT_NULL[table_name]:
        checks.append(F.when(F.col(col).isNull(), F.struct(
            F.lit(col).alias("column_name"), F.lit("not_null").alias("rule"),
            F.lit(None).cast("int").alias("actual_length"))))
    broken = table.select(F.col(key).cast("string").alias("row_key"),
                          F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("c"))
    return broken.select(F.lit(table_name).alias("table_name"), "row_key", "c.column_name",
                         "c.rule", "c.actual_length")


def warehouse_constraint_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report of Players, Clubs and Tournaments rows breaking declared rules."""
    api, countries = _api(spark, tables_dir), _countries(spark, tables_dir)
    return (check_constraints(W.players(api, countries), "Players")
            .unionByName(check_constraints(W.clubs(api, countries), "Clubs"))
            .unionByName(check_constraints(W.tournaments(api), "Tournaments")))


def refresh_ratings(player_table: DataFrame, api_docs: DataFrame) -> DataFrame:
    """Applies every usable stats document in fetch order to stored players.

    A class a document rates (non-zero) is set; classes it lacks or rates 0
    keep their stored value.  The result equals applying documents one by
    one, because the last setting document per (player, class) decides.
    """
    stats = D.usable(api_docs, "stats").select(
        F.regexp_extract("url", r"/player/([^/]+)/stats$", 1).alias("owner"),
        "fetched_at", "doc_id", F.from_json("body", D.STATS_SCHEMA).alias("b"))
    ratings = stats.select(
        F.lower("owner").alias("owner"), "fetched_at", "doc_id",
        *[F.nullif(F.col(f"b.chess_{c}.last.rating").try_cast("int"), F.lit(0)).alias(c)
          for c in D.RATING_CLASSES])
    order = F.struct("fetched_at", "doc_id")
    any_set = F.lit(False)
    for c in D.RATING_CLASSES:
        any_set = any_set | F.col(c).isNotNull()
    latest = ratings.groupBy("owner").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), order)).alias(f"new_{c}") for c in D.RATING_CLASSES],
        F.max(F.when(any_set, F.col("fetched_at"))).alias("rating_updated_at"))
    joined = player_table.join(latest, player_table["username"] == latest["owner"], "left")
    rated = {f"{c}_rating": F.coalesce(f"new_{c}", f"{c}_rating") for c in D.RATING_CLASSES}
    return joined.withColumns(rated).select(*player_table.columns, "rating_updated_at")


def refresh_player_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players after applying all stats documents in fetch order, written as a
    new version of the table beside the one before."""
    api, countries = _api(spark, tables_dir), _countries(spark, tables_dir)
    versions = SnapshotStore(spark, scratch_dir(spark, "players"))
    versions.commit(W.players(api, countries), 0)
    versions.commit(refresh_ratings(versions.latest(spark), api), 1)
    return versions.latest(spark).select(
        "player_id", "username", *[f"{c}_rating" for c in D.RATING_CLASSES], "rating_updated_at")


def player_rating_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rating each player has held per time class, with its period.

    Readings come from all usable stats documents, also of players without a
    profile; equal ratings in a row are one period.  A player's readings may be
    many, so they are numbered by ordered scans instead of a window per player.
    """
    body = F.from_json("body", D.STATS_SCHEMA)
    stats = D.usable(_api(spark, tables_dir), "stats").select(
        F.lower(F.regexp_extract("url", r"/player/([^/]+)/stats$", 1)).alias("username"), "fetched_at", "doc_id", body.alias("b"))
    readings = stats.select("username", "fetched_at", "doc_id", F.inline(F.array(*[
        F.struct(F.lit(c).alias("time_class"), F.col(f"b.chess_{c}.last.rating").try_cast("int").alias("rating"))
        for c in D.RATING_CLASSES]))).where("rating != 0")
    keys = ["username", "time_class"]
    one = readings.groupBy(*keys, "fetched_at").agg(F.max_by("rating", "doc_id").alias("rating"))
    before = ordered_scan(materialize(one, "readings"), keys, ["fetched_at"], lasts={"before": F.col("rating")}, exclusive=True)
    changed = F.when(F.col("before").eqNullSafe(F.col("rating")), 0).otherwise(1)
    numbered = ordered_scan(materialize(before, "changes"), keys, ["fetched_at"], sums={"period": changed})
    periods = materialize(numbered.groupBy(*keys, "period").agg(
        F.first("rating").alias("rating"), F.min("fetched_at").alias("valid_from"), F.count(F.lit(1)).alias("readings")), "periods")
    following = periods.select(*keys, (F.col("period") - 1).alias("period"), F.col("valid_from").alias("valid_to"))
    return periods.join(following, [*keys, "period"], "left").select(
        *keys, "rating", "valid_from", "valid_to", "readings")


def warehouse_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Primary and foreign keys that the landed data would break, with the
    offending values and how many rows have them.

    The load drops or merges such rows; this report shows what it meets.
    """
    api, countries = _api(spark, tables_dir), _countries(spark, tables_dir)
    texts = read_table(spark, tables_dir, "game_texts")
    player_table = materialize(W.players(api, countries, keep_profile_url=True), "players")
    tournament_table = W.tournaments(api)

    tags = texts.select(*[F.lower(C.pgn_tag("pgn", tag)).alias(name) for name, tag in W.TAGS.items()]).dropna()
    seats = tags.select(F.inline(F.array(*[
        F.struct(F.lit(f"FK_Games{tag}PlayerId").alias("constraint_name"), F.col(name).alias("value"))
        for name, tag in (("white", "White"), ("black", "Black"))])))
    usernames = player_table.select(F.lower("username").alias("value"))
    games = W.load_games(texts, player_table, tournament_table, moves=False).accepted
    linked = games.where("tournament_url is not null").select(
        F.lit("FK_TournamentGamesURLId").alias("constraint_name"), F.col("tournament_url").alias("value"))

    entries = W.club_list_entries(api).where("slug is not null").distinct()
    owners = player_table.select(F.col("profile_url").alias("owner_url"))
    ownerless = entries.join(owners, "owner_url", "left_anti").select(
        F.lit("FK_PlayersClubsPlayersId").alias("constraint_name"), F.lower(C.url_slug("owner_url")).alias("value"))
    clubless = entries.join(W.club_slugs(api, W.clubs(api, countries)), "slug", "left_anti").select(
        F.lit("FK_PlayersClubsClubsId").alias("constraint_name"), F.col("slug").alias("value"))

    broken = (seats.join(usernames, "value", "left_anti").select("constraint_name", "value")
              .unionByName(linked.join(tournament_table.select(F.col("url_id").alias("value")), "value", "left_anti"))
              .unionByName(ownerless).unionByName(clubless)
              .groupBy("constraint_name", "value").agg(F.count(F.lit(1)).alias("rows")))
    for name, documents, key in (("PK_Players", W.profile_documents(api), "player_id"),
                                 ("PK_Clubs", W.club_documents(api), "club_id"),
                                 ("PK_Tournaments", W.tournament_documents(api), "url_id")):
        shared = documents.groupBy(F.col(key).alias("value")).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
        broken = broken.unionByName(shared.withColumn("constraint_name", F.lit(name)))
    return broken
