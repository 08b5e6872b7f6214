"""Issue tracker jobs: captured HTTP requests to form posts, and the board
kept current by applying posts in arrival order.

Each public function takes ``(spark, tables_dir)`` with ``issue_board`` (the
seed state) and ``issue_posts`` (captured requests) in ``tables_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelpie.functions import messages as MSG
from kelpie.operators.scan import ordered_scan
from kelpie.session import materialize
from kelpie.sources.tables import read_table

BOARD_COLUMNS = ["key", "issue", "status", "assignee"]


def parse_requests(posts: DataFrame) -> DataFrame:
    """One row per seq (captured copies count once) with method, version,
    content length, body and response status."""
    unique = posts.dropDuplicates(["seq"])
    return unique.select("seq", MSG.request_parts("request").alias("r")).select("seq", "r.*")


def decode_forms(requests: DataFrame) -> DataFrame:
    """Decoded form fields of every POST request."""
    return (requests.where(F.col("method") == "POST")
            .select("seq", MSG.decode_form("body").alias("f")).select("seq", "f.*"))


def apply_posts(board: DataFrame, forms: DataFrame) -> DataFrame:
    """The board after applying decoded posts in seq order.

    ``existing`` replaces or inserts its key; ``new`` takes the largest key
    on the board at that moment plus one.  With ``c`` the running count of
    ``new`` posts, that key is ``c + max(board max, max over earlier
    existing posts of (key - c))``, so both running values come from
    range-partitioned scans over the whole log and no post waits for the
    one before it.  The last write per key (by seq) wins.
    """
    events = forms.where(((F.col("metadata") == "existing") & F.col("key").isNotNull())
                         | (F.col("metadata") == "new"))
    events = events.withColumn("is_new", (F.col("metadata") == "new").cast("long"))
    counted = materialize(ordered_scan(materialize(events, "issue-events"), [], ["seq"],
                                       sums={"c": F.col("is_new")}), "issue-counts")
    offsets = ordered_scan(counted, [], ["seq"], maxes={
        "m": F.when(F.col("is_new") == 0, F.col("key").cast("long") - F.col("c"))})
    seed_max = board.select(F.coalesce(F.max("key"), F.lit(0)).cast("long")).scalar()
    keyed = offsets.withColumn(
        "key", F.when(F.col("is_new") == 1, (F.col("c") + F.greatest(F.col("m"), seed_max)).cast("int"))
        .otherwise(F.col("key")))
    writes = keyed.select(*BOARD_COLUMNS, F.col("seq").cast("long").alias("_seq"))
    seed = board.select(*BOARD_COLUMNS, F.lit(None).cast("long").alias("_seq"))
    latest = seed.unionByName(writes).groupBy("key").agg(
        F.max_by(F.struct("issue", "status", "assignee"),
                 F.coalesce(F.col("_seq"), F.lit(-(2 ** 62)))).alias("r"))
    return latest.select("key", "r.*")


def parse_issue_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Method, version, content length, body and status of every request."""
    return parse_requests(read_table(spark, tables_dir, "issue_posts"))


def decode_issue_forms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key, issue, status, assignee and metadata of every POST body."""
    return decode_forms(parse_issue_requests(spark, tables_dir))


def final_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The board after all posts, computed as one batch job."""
    return apply_posts(read_table(spark, tables_dir, "issue_board"), decode_issue_forms(spark, tables_dir))


def issue_board_upserts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The board after reading all posts as a stream (see
    ``kelpie.streaming.issues``); equal to ``final_board``."""
    from kelpie.streaming.issues import run_board_stream
    return run_board_stream(spark, tables_dir)


def issue_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issues per (status, assignee) on the final board."""
    return issue_board_upserts(spark, tables_dir).groupBy("status", "assignee").agg(
        F.count(F.lit(1)).alias("issues"))
