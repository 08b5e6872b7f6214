"""Versioned snapshots written by ``foreachBatch`` sinks.

Snapshot ``n`` lives in ``<root>/v=<n>`` and is committed by a small marker
dataset ``<root>/_commits/<n>`` written after the data (Spark writes it with
a ``_SUCCESS`` file).  Readers only see committed versions, so a batch that
failed half-way is invisible and is simply rewritten when Spark retries it
with the same batch id.  Old versions stay readable.  Paths go through the
Hadoop FileSystem API, so any shared file system the cluster names works.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession


class SnapshotStore:
    """Committed table versions under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commit_dir(self) -> str:
        return f"{self.root}/_commits"

    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def versions(self) -> list[int]:
        fs, cdir = self._fs_path(self._commit_dir())
        if not fs.exists(cdir):
            return []
        out = []
        for status in fs.listStatus(cdir):
            name = status.getPath().getName()
            if name.isdigit() and fs.exists(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
                    status.getPath(), "_SUCCESS")):
                out.append(int(name))
        return sorted(out)

    def meta(self, version: int) -> dict:
        text = self.spark.read.text(f"{self._commit_dir()}/{version}").first()
        return json.loads(text[0]) if text else {}

    def meta_before(self, batch_id: int) -> dict:
        earlier = [v for v in self.versions() if v < batch_id]
        return self.meta(max(earlier)) if earlier else {}

    def latest_before(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        earlier = [v for v in self.versions() if v < batch_id]
        return spark.read.parquet(f"{self.root}/v={max(earlier)}") if earlier else None

    def latest(self, spark: SparkSession) -> DataFrame | None:
        versions = self.versions()
        return spark.read.parquet(f"{self.root}/v={max(versions)}") if versions else None

    def commit(self, df: DataFrame, batch_id: int, meta: dict | None = None) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/v={batch_id}")
        marker = self.spark.createDataFrame([(json.dumps(meta or {}),)], "value string").coalesce(1)
        marker.write.mode("overwrite").text(f"{self._commit_dir()}/{batch_id}")
