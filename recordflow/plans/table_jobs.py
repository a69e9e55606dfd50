"""Batch jobs over ``t1_statements``: the insert log of table ``t1(i)`` partitioned by ``(x, y)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordflow.operators import tables
from recordflow.session import table, work_dir

T1_SCHEMA = "i int, x int, y string"


def statements(spark: SparkSession, base: str) -> DataFrame:
    """The insert-statement log of table t1."""
    return table(spark, base, "t1_statements")


def overwrite_partition(spark: SparkSession, base: str) -> DataFrame:
    """Apply only the partition overwrites, in order, to an empty t1."""
    return tables.replay_statements(statements(spark, base), kinds=(tables.OVERWRITE,))


def append_to_partition(spark: SparkSession, base: str) -> DataFrame:
    """Apply only the appends to named partitions."""
    return tables.replay_statements(statements(spark, base), kinds=(tables.APPEND,))


def insert_dynamic(spark: SparkSession, base: str) -> DataFrame:
    """Apply only the dynamic inserts; each row lands in the partition it names."""
    return tables.replay_statements(statements(spark, base), kinds=(tables.INSERT,))


def replay_t1_statements(spark: SparkSession, base: str) -> DataFrame:
    """Apply the whole log, store t1 as one folder per partition and read it back."""
    rows = tables.replay_statements(statements(spark, base))
    out = work_dir(spark, "t1")
    tables.write_partitioned(rows, out)
    return tables.read_partitioned(spark, out, T1_SCHEMA).select("i", "x", "y")


def t1_partition_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per non-empty partition of t1 after the whole log: rows and rows with null ``i``."""
    return tables.partition_counts(tables.replay_statements(statements(spark, base)))
