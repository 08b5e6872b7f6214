"""Streaming upkeep of the issue board.

Captured requests are read as a file stream with a checkpoint.  Each
micro-batch is applied with ``foreachBatch``: its decoded posts are added to a
log and applied in seq order to the latest board snapshot, and the new snapshot
is written under the batch id.  If a post comes late, after one with a higher
seq, the board is built again from the whole log, so the result does not
depend on how the input is cut.  A retried batch rewrites the same snapshot from the same inputs, so it is
applied exactly once; a restart resumes from the checkpoint and the last
committed snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelpie.plans import issues as I
from kelpie.session import scratch_dir
from kelpie.sources.tables import read_table, stream_table, table_path
from kelpie.streaming.snapshots import SnapshotStore


def board_batch_writer(store: SnapshotStore, seed: DataFrame, log: str):
    """``foreachBatch`` function applying one batch of captured requests."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous = store.latest_before(spark, batch_id)
        last_seq = store.meta_before(batch_id).get("last_seq", -1)
        own = f"{log}/batch={batch_id}"
        I.decode_forms(I.parse_requests(batch)).write.mode("overwrite").parquet(own)
        first, top = batch.agg(F.min("seq"), F.max("seq")).first()
        if previous is None or first is not None and first <= last_seq:
            forms = spark.read.parquet(log).where(F.col("batch") <= batch_id).drop("batch").dropDuplicates(["seq"])
            board = I.apply_posts(seed, forms)
        else:
            board = I.apply_posts(previous, spark.read.parquet(own))
        store.commit(board, batch_id, {"last_seq": max(last_seq, top if top is not None else -1)})

    return apply


def run_board_stream(spark: SparkSession, tables_dir: str, posts_path: str | None = None,
                     work_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Runs the board stream over every available file and returns the
    final snapshot.  ``posts_path`` defaults to the ``issue_posts`` table;
    a folder of Parquet files is read in arrival order."""
    work_dir = work_dir or scratch_dir(spark, "issue-board")
    posts_path = posts_path or table_path(tables_dir, "issue_posts")
    schema = read_table(spark, tables_dir, "issue_posts").schema
    seed = read_table(spark, tables_dir, "issue_board").select(*I.BOARD_COLUMNS)
    store = SnapshotStore(spark, f"{work_dir}/board")
    stream = stream_table(spark, posts_path, schema, max_files_per_trigger)
    query = (stream.writeStream.foreachBatch(board_batch_writer(store, seed, f"{work_dir}/posts"))
             .option("checkpointLocation", f"{work_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    final = store.latest(spark)
    return final if final is not None else seed

