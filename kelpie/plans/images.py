"""Image preparation over the landed pictures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelpie.functions.arrays import normalize_image
from kelpie.sources.tables import read_table

PIXELS = 3 * 32 * 32


def normalize_image_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every whole picture with its channels scaled to [-1, 1]; pictures that
    were cut off are left out."""
    whole = read_table(spark, tables_dir, "images").where(F.size("pixels") == PIXELS)
    return whole.select("image_id", "label", normalize_image("pixels").alias("normalized"))
