"""Landed API documents: JSON bodies fetched from a chess site's public API.

Bodies are parsed with declared schemas whose leaves are strings, so a number
written as text (or text where a number was expected) never voids the rest of
the document; values are typed afterwards with ``try_cast``.  A body that is
not a JSON object is kept aside rather than read as an empty document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kelpie.functions.messages import is_json_object

TOURNAMENT_SCHEMA = "name string, url string, settings string, players string"
SETTINGS_SCHEMA = ("time_control string, time_class string, type string, "
                   "is_rated string, is_official string")
PLAYER_SCHEMA = ("player_id string, username string, name string, title string, "
                 "country string, fide string")
STATS_SCHEMA = ", ".join(
    f"chess_{c} struct<last: struct<rating: string>>" for c in ("daily", "rapid", "blitz", "bullet"))
CLUB_LIST_SCHEMA = "clubs array<struct<`@id`: string>>"
CLUB_SCHEMA = "club_id string, name string, country string, url string"
COUNTRY_SCHEMA = "name string, code string"

RATING_CLASSES = ("daily", "rapid", "blitz", "bullet")


def with_usability(api_docs: DataFrame) -> DataFrame:
    """Adds ``usable`` (status 200 and a JSON-object body) and, for unusable
    rows, ``reason`` ('http_status' or 'bad_json')."""
    ok_status = F.col("status") == 200
    parsed = is_json_object("body")
    return (api_docs
            .withColumn("usable", ok_status & parsed)
            .withColumn("reason", F.when(~ok_status, F.lit("http_status"))
                        .when(~parsed, F.lit("bad_json"))))


def quarantine(api_docs: DataFrame) -> DataFrame:
    """Documents that cannot be used, with the reason."""
    return (with_usability(api_docs).where(~F.col("usable"))
            .select("doc_id", "kind", "url", "status", "reason"))


def usable(api_docs: DataFrame, kind: str) -> DataFrame:
    """Status-200 documents of one kind whose body is a JSON object."""
    return (api_docs.where((F.col("kind") == kind) & (F.col("status") == 200))
            .where(is_json_object("body")))


def latest_per(df: DataFrame, key: str | list[str], order: tuple[str, ...] = ("fetched_at", "doc_id")) -> DataFrame:
    """Keeps the row with the largest ``order`` per key.

    Done as an aggregation (``max_by``) rather than a window: partial
    aggregation collapses a hot key's re-fetches on the map side.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*others), F.struct(*[F.col(c) for c in order])).alias("_row"))
    return picked.select(*keys, "_row.*")


def decimal_text(col: Column) -> Column:
    """A JSON number id as decimal text (``1004``), other text kept as is."""
    return F.coalesce(col.try_cast("bigint").cast("string"), col)


def country_names(country_docs: DataFrame) -> DataFrame:
    """Country URL to country name, one row per URL (latest fetch wins)."""
    named = country_docs.select(
        "url", "fetched_at", F.from_json("body", COUNTRY_SCHEMA)["name"].alias("country_name"))
    return (named.groupBy("url")
            .agg(F.max_by("country_name", "fetched_at").alias("country_name"))
            .withColumnRenamed("url", "country_url"))
