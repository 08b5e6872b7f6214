"""Multiplayer race game jobs over logged websocket messages.

Each public function takes ``(spark, tables_dir)`` with ``race_messages``.
Per-client and per-room state is the latest row by each client's own
message number (or by room order), so a late message never overwrites a
newer one.  The streaming versions live in ``kelpie.streaming.race``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelpie.functions import messages as MSG
from kelpie.operators.scan import ordered_scan
from kelpie.session import materialize
from kelpie.sources.tables import read_table

STATE_COLUMNS = ["room", "client", "seq", "ts", "x", "y", "vx", "vy", "rt", "thrust_on"]
TARGET_COLUMNS = ["room", "set_by_msg", "set_by_client", "ts", "target_id", "target_x", "target_y",
                  "target_r"]


def parse_states(messages: DataFrame) -> DataFrame:
    """One row per 'state' message with its parsed own state and target."""
    states = messages.where(F.col("kind") == "state")
    return states.select("msg_id", "room", "client", "seq", "ts",
                         MSG.state_message("payload").alias("s")).select(
        "msg_id", "room", "client", "seq", "ts", "s.*")


def latest_states(parsed: DataFrame) -> DataFrame:
    """Per client, the valid state with the largest seq (smallest msg_id
    among resent copies).  An aggregation: a busy client's rows are reduced
    on the map side."""
    valid = parsed.where(F.col("valid"))
    order = F.struct(F.col("seq"), (-F.col("msg_id")).alias("m"))
    latest = valid.groupBy("client").agg(
        F.max_by(F.struct(*[c for c in STATE_COLUMNS if c != "client"]), order).alias("r"))
    return latest.select("client", "r.*").select(*STATE_COLUMNS)


def room_target_table(parsed: DataFrame) -> DataFrame:
    """Per room, the last written target in room order (ts, then msg_id)."""
    targets = parsed.where(F.col("valid") & F.col("target_id").isNotNull())
    order = F.struct("ts", "msg_id")
    latest = targets.groupBy("room").agg(F.max_by(F.struct(
        F.col("msg_id").alias("set_by_msg"), F.col("client").alias("set_by_client"), "ts", "target_id",
        "target_x", "target_y", "target_r"), order).alias("r"))
    return latest.select("room", "r.*").select(*TARGET_COLUMNS)


def client_activity(messages: DataFrame) -> DataFrame:
    """Per client: room, open time, largest seq and its time, and whether a
    close message exists."""
    return messages.groupBy("client").agg(
        F.max_by("room", F.struct("seq", "msg_id")).alias("room"),
        F.min(F.when(F.col("kind") == "open", F.col("ts"))).alias("opened_at"),
        F.max("seq").alias("last_seq"),
        F.max_by("ts", F.struct("seq", "msg_id")).alias("last_ts"),
        F.max((F.col("kind") == "close").cast("int")).alias("_closed"))


def active_client_table(messages: DataFrame, latest: DataFrame) -> DataFrame:
    """Clients without a close message, with their last position."""
    act = client_activity(messages).where(F.col("_closed") == 0).drop("_closed")
    return act.join(latest.select("client", "x", "y"), "client", "left").select(
        "client", "room", "opened_at", "last_seq", "last_ts", "x", "y")


def peer_state_table(active: DataFrame, latest: DataFrame) -> DataFrame:
    """Every ordered pair of distinct active clients with a state in the
    same room, with the peer's latest state.  The output itself has one row
    per pair; the join is an equi-join on room."""
    placed = active.where(F.col("x").isNotNull()).select("room", "client")
    peers = placed.join(latest.drop("seq", "ts", "room"), "client").select(
        "room", F.col("client").alias("peer"), "x", "y", "vx", "vy", "rt", "thrust_on")
    return placed.join(peers, "room").where(F.col("client") != F.col("peer")).select(
        "room", "client", "peer", "x", "y", "vx", "vy", "rt", "thrust_on")


def target_hit_table(parsed: DataFrame) -> DataFrame:
    """Valid rows strictly inside the target in force: the last target
    written in the room by a strictly earlier row (room order ts, msg_id).

    An as-of lookup done as a range-partitioned scan carrying the last
    target, so the busiest room is spread over many tasks.
    """
    valid = parsed.where(F.col("valid"))
    written = F.when(F.col("target_id").isNotNull(), F.struct(
        F.col("msg_id").alias("m"), F.col("target_x").alias("tx"), F.col("target_y").alias("ty"),
        F.col("target_r").alias("tr")))
    scanned = ordered_scan(materialize(valid, "valid-states"), ["room"], ["ts", "msg_id"], lasts={"t": written},
                           exclusive=True)
    dist = F.hypot(F.col("x") - F.col("t.tx"), F.col("y") - F.col("t.ty"))
    hits = scanned.where(F.col("t").isNotNull()).withColumn("distance", dist)
    return hits.where(F.col("distance") < F.col("t.tr")).select(
        "msg_id", "room", "client", F.col("t.m").alias("target_msg"), "distance")


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "race_messages")


def parse_state_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each state message's own state and optional new shared target."""
    return parse_states(_messages(spark, tables_dir))


def latest_client_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last known state of every connection, read as a stream."""
    from kelpie.streaming.race import run_latest_states
    return run_latest_states(spark, tables_dir)


def room_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current shared target of each room, read as a stream."""
    from kelpie.streaming.race import run_room_targets
    return run_room_targets(spark, tables_dir)


def active_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connections still open at the end of the stream, with last state."""
    from kelpie.streaming.race import run_active_clients
    return run_active_clients(spark, tables_dir)


def peer_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every active client, the latest state of every other one in its room."""
    msgs = _messages(spark, tables_dir)
    latest = latest_states(parse_states(msgs))
    return peer_state_table(active_client_table(msgs, latest), latest)


def target_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged positions strictly inside the room's target in force."""
    return target_hit_table(parse_state_messages(spark, tables_dir))
