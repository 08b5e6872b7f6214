"""Streaming load of game records as PGN files land.

Game texts are read as a file stream with a checkpoint, against a static
players dimension written once at start.  Each micro-batch, in load order,
skips games whose (white, black, date) is already stored, numbers new games
after the largest stored id and writes Games, GameTurns, TournamentGames
and rejects into a folder named by the batch id, committed by a marker.  A
retried batch overwrites its own folder, and readers only see committed
batches, so a stop and restart stores no game twice and reuses no id.

If a file brings records that belong before stored ones, its batch writes all
tables anew, numbered in load order.  The result is thus the same however the
records are cut into files and in whatever order these land.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelpie.plans import loader as L
from kelpie.plans import warehouse as W
from kelpie.session import materialize, scratch_dir
from kelpie.sources.tables import read_table, stream_table, table_path
from kelpie.streaming.snapshots import SnapshotStore


class BatchTables:
    """Per-batch folders of the streamed tables with commit markers."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self.commits = SnapshotStore(spark, f"{self.root}/_batches")

    def committed(self, before: int | None = None) -> list[int]:
        """The batches that make up the tables: the last one that wrote them
        whole, and those after it."""
        ids = [i for i in self.commits.versions() if before is None or i < before]
        since = self.commits.meta(ids[-1])["since"] if ids else 0
        return [i for i in ids if i >= since]

    def read(self, spark: SparkSession, table: str, before: int | None = None) -> DataFrame:
        ids = self.committed(before)
        schema = L.SCHEMAS[table]
        if not ids:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(*[f"{self.root}/{table}/batch={i}" for i in ids])

    def write(self, table: str, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/{table}/batch={batch_id}")

    def commit(self, spark: SparkSession, batch_id: int, whole: bool) -> None:
        since = batch_id if whole else self.commits.meta_before(batch_id).get("since", 0)
        self.commits.commit(spark.createDataFrame([(batch_id,)], "batch long"), batch_id, {"since": since})


def ingest_writer(tables: BatchTables, players: DataFrame, tournaments: DataFrame):
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stored = tables.read(spark, "AcceptedGames", before=batch_id)
        records = materialize(W.classify_records(W.game_records(batch), players), "records")
        order = F.struct(*W.LOAD_ORDER)
        start, newest = stored.agg(F.coalesce(F.max("game_id"), F.lit(0)), F.max(order)).first()
        earliest = records.where("reason is null").agg(F.min(order)).first()[0]
        late = newest is not None and earliest is not None and earliest < newest
        if late:  # number all games again, as if they had come in load order
            records = records.unionByName(stored.drop("game_id"), allowMissingColumns=True)
            load = W.number_games(records, tournaments)
            rejects = load.rejects.unionByName(tables.read(spark, "GameRejects", before=batch_id))
        else:
            load = W.number_games(records, tournaments, start_id=int(start), stored=stored)
            rejects = load.rejects
        tables.write("AcceptedGames", load.accepted.select(*L.columns("AcceptedGames")), batch_id)
        tables.write("Games", load.games.select(*L.columns("Games")), batch_id)
        tables.write("GameTurns", load.turns, batch_id)
        tables.write("TournamentGames", load.links, batch_id)
        tables.write("GameRejects", rejects, batch_id)
        tables.commit(spark, batch_id, whole=late)

    return apply


def run_game_ingest(spark: SparkSession, tables_dir: str, path: str | None = None, work_dir: str | None = None,
                    max_files_per_trigger: int | None = None) -> BatchTables:
    """Runs the ingest stream over every available file."""
    work_dir = work_dir or scratch_dir(spark, "game-ingest")
    api = read_table(spark, tables_dir, "api_docs")
    countries = read_table(spark, tables_dir, "country_docs")
    dims = f"{work_dir}/dimensions"
    if not L._is_directory(spark, f"{dims}/players"):
        W.players(api, countries).write.mode("overwrite").parquet(f"{dims}/players")
        W.tournaments(api).write.mode("overwrite").parquet(f"{dims}/tournaments")
    players = spark.read.parquet(f"{dims}/players")
    tournaments = spark.read.parquet(f"{dims}/tournaments")
    schema = read_table(spark, tables_dir, "game_texts").schema
    source = stream_table(spark, path or table_path(tables_dir, "game_texts"), schema, max_files_per_trigger)
    tables = BatchTables(spark, f"{work_dir}/tables")
    query = (source.writeStream.foreachBatch(ingest_writer(tables, players, tournaments))
             .option("checkpointLocation", f"{work_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return tables


def incremental_game_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored Games table after streaming every landed game record."""
    tables = run_game_ingest(spark, tables_dir)
    return tables.read(spark, "Games")
