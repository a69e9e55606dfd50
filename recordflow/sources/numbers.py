"""Generated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def generate_range(spark: SparkSession, start: int, end: int, partitions: int | None = None) -> DataFrame:
    """``id`` from ``start`` to ``end`` inclusive, spread over ``partitions`` slices."""
    return spark.range(start, end + 1, 1, partitions)
