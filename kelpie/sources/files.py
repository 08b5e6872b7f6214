"""Readers for text files as users have them: multi-game PGN files, CSV exports
with a title above the header, and matrices of numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kelpie.session import materialize

# Every game of a PGN file opens with its Event tag at the start of a line.
EVENT_TAG = '[Event "'
GAME_TAGS = {"event": "Event", "white": "White", "black": "Black", "result": "Result", "date": "Date",
             "end_time": "EndTime", "time_control": "TimeControl"}


def numbered_records(spark: SparkSession, path: str, separator: str | None = None,
                     source: str = "_metadata.file_path") -> DataFrame:
    """The records of all text files under ``path``, numbered within their file.

    Returns source_file, record_no (from 1) and value.  Without a ``separator``
    records are lines.  Large files are read by several tasks; a record's number
    is its place in its part of the file plus the records of the parts before,
    so no file is sorted or gathered.  ``source`` names the files: by their path,
    or a partition column of the folder that keeps one file per value.
    """
    reader = spark.read.option("lineSep", separator) if separator else spark.read
    records = materialize(reader.text(path).select(
        F.col(source).cast("string").alias("source_file"), F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("place"), "value"), "records")
    parts = records.groupBy("source_file", "part").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy("source_file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("source_file", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    return records.join(parts, ["source_file", "part"]).select(
        "source_file", (F.col("place") + F.col("shift") + 1).alias("record_no"), "value")


def read_pgn_files(spark: SparkSession, path: str, source: str = "_metadata.file_path") -> DataFrame:
    """The game records of the PGN files under ``path``: source_file, file_pos
    (1, 2, ... within the file) and pgn, the record's text.

    A game starts at each line that begins with ``[Event "``; what comes before
    a file's first game is dropped.
    """
    # Line ends belong to the separator, so only a file's first record can open with the tag itself.
    records = numbered_records(spark, path, "\n" + EVENT_TAG, source)
    opening = F.when(F.col("record_no") == 1, F.ltrim("value", F.lit("\ufeff"))).otherwise(F.concat(F.lit(EVENT_TAG), "value"))
    records = records.select("source_file", "record_no", opening.alias("pgn"))
    is_game = F.col("pgn").startswith(EVENT_TAG)
    dropped = records.where((F.col("record_no") == 1) & ~is_game).select("source_file", F.lit(1).alias("dropped"))
    return records.where(is_game).join(dropped, "source_file", "left").select(
        "source_file", (F.col("record_no") - F.coalesce("dropped", F.lit(0))).cast("int").alias("file_pos"), "pgn")


def _tag(header: Column, name: str) -> Column:
    """Value of the first line ``[Name "value"]``, null without one."""
    line = rf'(?md)^\[{name} "(.*)"\]\r?$'
    return F.when(header.rlike(line), F.regexp_extract(header, line, 1))


def read_games(spark: SparkSession, path: str, source: str = "_metadata.file_path") -> DataFrame:
    """One row per game of the PGN files under ``path``, with LF or CRLF ends.

    A game's tags are the lines ``[Name "value"]`` above the first other line
    that isn't empty; all text from there on is movetext, with comments and
    variations, and single spaces between words.  Returns source_file, game_no
    (1, 2, ... within the file), the tags event, white, black, result, date,
    end_time and time_control (null if absent, the first if repeated) and
    movetext (empty if there is none).
    """
    moves_at = F.regexp_instr("pgn", F.lit(r"(?md)^([^\[\r\n]|\r[^\n])"))
    games = read_pgn_files(spark, path, source).withColumn(
        "moves_at", F.when(moves_at > 0, moves_at).otherwise(F.char_length("pgn") + 1))
    games = games.withColumn("header", F.col("pgn").substr(F.lit(1), F.col("moves_at") - 1))
    moves = F.regexp_replace(F.col("pgn").substr(F.col("moves_at"), F.char_length("pgn")), r"[ \t\r\n]+", " ")
    return games.select("source_file", F.col("file_pos").alias("game_no"),
                        *[_tag(F.col("header"), tag).alias(name) for name, tag in GAME_TAGS.items()],
                        F.trim(moves).alias("movetext"))


def read_titled_csv(spark: SparkSession, path: str, schema: StructType, title_rows: int = 1) -> DataFrame:
    """The rows of CSV files that have title rows above their header row.

    Each file's first ``title_rows`` lines and the header after them are known by
    their place, whatever they contain and however the file is split.  Columns
    are found by the header's names, so files may order them differently;
    those not in ``schema`` are left out, and those missing are null.  An empty
    field, or one that is no value of its type, is null; ``NaN`` is NaN.
    """
    lines = numbered_records(spark, path)
    heads = lines.where(F.col("record_no") == title_rows + 1)
    width = heads.agg(F.max(F.size(F.split("value", ",")))).first()[0] or 1
    columns = ", ".join(f"c{i} string" for i in range(width))
    fields = F.from_csv("value", columns, {"mode": "PERMISSIVE"})
    fields = F.array(*[F.trim(fields[f"c{i}"]) for i in range(width)])
    rows = lines.where((F.col("record_no") > title_rows + 1) & (F.trim("value") != ""))
    rows = rows.select("source_file", fields.alias("fields")).join(
        heads.select("source_file", fields.alias("names")), "source_file")

    def value(name: str, kind: str) -> Column:
        place = F.array_position("names", name).cast("int")
        return F.when(place > 0, F.get("fields", place - 1)).try_cast(kind).alias(name)

    return rows.select(*[value(f.name, f.dataType.simpleString()) for f in schema])


def read_matrix(spark: SparkSession, path: str, names: list[str], last: bool = False) -> DataFrame:
    """The first numbers of each line of a matrix in text, or its ``last`` ones,
    as one double column for each of ``names``.  White space separates numbers;
    empty lines are left out; what is missing or no number is null."""
    fields = F.filter(F.split("value", r"\s+"), lambda f: f != "")
    lines = spark.read.text(path).select(fields.alias("fields")).where("size(fields) > 0")
    skipped = F.size("fields") - len(names) if last else F.lit(0)
    return lines.select(*[F.get("fields", skipped + i).try_cast("double").alias(name) for i, name in enumerate(names)])


def register_views(tables: dict[str, DataFrame]) -> None:
    """Names DataFrames for SQL; registering a name again replaces it."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
