"""Streaming state of the race game: latest state per client, current target
per room and the set of open connections.

Messages are read as a file stream with a checkpoint.  Keyed state lives in
Spark's state store (an update-mode aggregation, or
``applyInPandasWithState`` where a close message must drop a client); each
micro-batch's changed keys are merged into a versioned snapshot by
``foreachBatch``, so the snapshot after the last batch equals the batch
result whatever the batch cuts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from kelpie.functions import messages as MSG
from kelpie.plans import race as RC
from kelpie.session import scratch_dir
from kelpie.sources.tables import read_table, stream_table, table_path
from kelpie.streaming.snapshots import SnapshotStore


def _merge_writer(store: SnapshotStore, key: str):
    """``foreachBatch`` function upserting changed keys into the snapshot."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous = store.latest_before(spark, batch_id)
        merged = batch if previous is None else previous.join(batch.select(key), key, "left_anti").unionByName(
            batch.select(*previous.columns))
        store.commit(merged, batch_id)

    return apply


def _client_writer(store: SnapshotStore):
    """Like ``_merge_writer``, but a client that was closed stays closed
    whatever arrives for it later."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        merged, previous = batch, store.latest_before(batch.sparkSession, batch_id)
        if previous is not None:
            changed = batch.join(previous.where("closed").select("client"), "client", "left_anti")
            merged = previous.join(changed.select("client"), "client", "left_anti").unionByName(changed)
        store.commit(merged, batch_id)

    return apply


def _run(stream: DataFrame, writer, work_dir: str, mode: str = "update") -> None:
    query = (stream.writeStream.outputMode(mode).foreachBatch(writer)
             .option("checkpointLocation", f"{work_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _source(spark: SparkSession, tables_dir: str, path: str | None, max_files: int | None) -> DataFrame:
    schema = read_table(spark, tables_dir, "race_messages").schema
    return stream_table(spark, path or table_path(tables_dir, "race_messages"), schema, max_files)


def latest_state_stream(messages: DataFrame) -> DataFrame:
    """Update-mode aggregation: the valid state with the largest seq per client."""
    valid = RC.parse_states(messages).where(F.col("valid"))
    order = F.struct(F.col("seq"), (-F.col("msg_id")).alias("m"))
    latest = valid.groupBy("client").agg(
        F.max_by(F.struct(*[c for c in RC.STATE_COLUMNS if c != "client"]), order).alias("r"))
    return latest.select("client", "r.*").select(*RC.STATE_COLUMNS)


def run_latest_states(spark: SparkSession, tables_dir: str, path: str | None = None,
                      work_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    work_dir = work_dir or scratch_dir(spark, "latest-states")
    store = SnapshotStore(spark, f"{work_dir}/snapshot")
    _run(latest_state_stream(_source(spark, tables_dir, path, max_files_per_trigger)),
         _merge_writer(store, "client"), work_dir)
    out = store.latest(spark)
    return out.select(*RC.STATE_COLUMNS) if out is not None else RC.latest_states(
        RC.parse_states(read_table(spark, tables_dir, "race_messages")).limit(0))


def room_target_stream(messages: DataFrame) -> DataFrame:
    """Update-mode aggregation: the last written target per room; a room's
    row changes only when a target is written."""
    return RC.room_target_table(RC.parse_states(messages))


def run_room_targets(spark: SparkSession, tables_dir: str, path: str | None = None,
                     work_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    work_dir = work_dir or scratch_dir(spark, "room-targets")
    store = SnapshotStore(spark, f"{work_dir}/snapshot")
    _run(room_target_stream(_source(spark, tables_dir, path, max_files_per_trigger)),
         _merge_writer(store, "room"), work_dir)
    out = store.latest(spark)
    if out is None:
        return RC.room_target_table(RC.parse_states(read_table(spark, tables_dir, "race_messages")).limit(0))
    return out.select(*RC.TARGET_COLUMNS)


CLIENT_STATE_SCHEMA = ("room string, opened_at timestamp_ntz, last_seq long, last_msg long, last_ts timestamp_ntz, "
                       "x double, y double, x_seq long, x_msg long")
CLIENT_OUT_SCHEMA = ("client string, room string, opened_at timestamp_ntz, last_seq long, "
                     "last_ts timestamp_ntz, x double, y double, closed boolean")


def _track_client(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Folds a client's messages into its state.  A close message removes the
    state; the row that reports it lets the snapshot keep the client closed."""
    (client,) = key
    if state.exists:
        (room, opened, last_seq, last_msg, last_ts, x, y, x_seq, x_msg) = state.get
    else:
        room = opened = last_ts = x = y = None
        last_seq = last_msg = x_seq = x_msg = None
    closed = False
    for pdf in batches:
        for row in pdf.itertuples(index=False):
            if row.kind == "close":
                closed = True
            if row.kind == "open" and (opened is None or row.ts < opened):
                opened = row.ts
            if last_seq is None or (row.seq, -row.msg_id) > (last_seq, -last_msg):
                last_seq, last_msg, last_ts, room = row.seq, row.msg_id, row.ts, row.room
            if row.valid and (x_seq is None or (row.seq, -row.msg_id) > (x_seq, -x_msg)):
                x_seq, x_msg, x, y = row.seq, row.msg_id, row.x, row.y
    if closed:
        state.remove()
        room = opened = last_seq = last_ts = x = y = None
    else:
        state.update((room, opened, last_seq, last_msg, last_ts, x, y, x_seq, x_msg))
    yield pd.DataFrame([{"client": client, "room": room, "opened_at": opened, "last_seq": last_seq,
                         "last_ts": last_ts, "x": x, "y": y, "closed": closed}])


def active_client_stream(messages: DataFrame) -> DataFrame:
    """Per-client state with ``applyInPandasWithState``.

    The per-row work is a small fold over one client's new messages in a
    micro-batch; the state store keeps one row per client.
    """
    s = MSG.state_message("payload")
    rows = messages.select("client", "msg_id", "room", "seq", "ts", "kind", s.alias("s")).select(
        "client", "msg_id", "room", "seq", "ts", "kind",
        ((F.col("kind") == "state") & F.col("s.valid")).alias("valid"), "s.x", "s.y")
    return rows.groupBy("client").applyInPandasWithState(
        _track_client, CLIENT_OUT_SCHEMA, CLIENT_STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)


def run_active_clients(spark: SparkSession, tables_dir: str, path: str | None = None,
                       work_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    work_dir = work_dir or scratch_dir(spark, "active-clients")
    store = SnapshotStore(spark, f"{work_dir}/snapshot")
    source = _source(spark, tables_dir, path, max_files_per_trigger)
    _run(active_client_stream(source), _client_writer(store), work_dir)
    out = store.latest(spark)
    cols = ["client", "room", "opened_at", "last_seq", "last_ts", "x", "y"]
    if out is None:
        return spark.createDataFrame([], CLIENT_OUT_SCHEMA).select(*cols)
    return out.where("not closed").select(*cols)
