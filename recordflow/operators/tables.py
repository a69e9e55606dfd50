"""Partitioned tables: inserts into named partitions and statement-log replay.

Two layers:

* Catalog operators that run the three insert forms against a Spark table
  partitioned by ``(x, y)``-style columns, with partition values bound as
  parameters and columns matched by name, never by position.
* :func:`replay_statements`, which applies a whole log of such inserts at
  once.  Instead of running statements one by one, it finds for every
  partition the last overwrite (by ``issued_at``, then statement id) and keeps
  the rows of that overwrite and of every later statement naming the partition.
  That is one explode, one small aggregate and one join against the per-
  partition overwrite table, whatever the length of the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

OVERWRITE = "overwrite_partition"
APPEND = "append_partition"
INSERT = "insert"


def _quoted(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def create_partitioned_table(spark: SparkSession, name: str, columns: str, partition_by, location: str | None = None):
    """``CREATE TABLE IF NOT EXISTS name (columns) USING parquet PARTITIONED BY (...)``."""
    parts = ", ".join(f"`{p}`" for p in partition_by)
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_quoted(name)} ({columns}) USING parquet PARTITIONED BY ({parts}){where}")


def _partition_clause(partition: dict) -> tuple[str, dict]:
    spec = ", ".join(f"`{k}` = :p{i}" for i, k in enumerate(partition))
    args = {f"p{i}": v for i, v in enumerate(partition.values())}
    return spec, args


def overwrite_partition(df: DataFrame, table: str, partition: dict) -> None:
    """Replace the rows of one named partition with ``df``; no rows empties it."""
    spec, args = _partition_clause(partition)
    view = f"_rows_{abs(hash((table, tuple(partition.items()))))}"
    df.createOrReplaceTempView(view)
    cols = ", ".join(f"`{c}`" for c in df.columns)
    df.sparkSession.sql(
        f"INSERT OVERWRITE {_quoted(table)} PARTITION ({spec}) ({cols}) SELECT {cols} FROM {view}", args=args
    )


def append_to_partition(df: DataFrame, table: str, partition: dict) -> None:
    """Append rows, given for the non-partition columns only, to one named partition."""
    spec, args = _partition_clause(partition)
    view = f"_rows_{abs(hash((table, tuple(partition.items()), 'append')))}"
    df.createOrReplaceTempView(view)
    cols = ", ".join(f"`{c}`" for c in df.columns)
    df.sparkSession.sql(f"INSERT INTO {_quoted(table)} PARTITION ({spec}) ({cols}) SELECT {cols} FROM {view}", args=args)


def insert_dynamic(df: DataFrame, table: str) -> None:
    """Append rows to the partitions their own values name, matching columns by name."""
    view = f"_rows_{abs(hash((table, 'dynamic')))}"
    df.createOrReplaceTempView(view)
    df.sparkSession.sql(f"INSERT INTO {_quoted(table)} BY NAME SELECT * FROM {view}")


def statement_rows(statements: DataFrame) -> DataFrame:
    """One row per VALUES element: ``stmt_id, kind, issued_at, i, x, y``.

    Partition-naming statements take ``x`` and ``y`` from the statement;
    dynamic inserts from the element itself.
    """
    dynamic = F.col("kind") == INSERT
    return statements.select(
        "stmt_id", "kind", "issued_at", "part_x", "part_y", F.explode("value_rows").alias("v")
    ).select(
        "stmt_id",
        "kind",
        "issued_at",
        F.col("v.i").alias("i"),
        F.when(dynamic, F.col("v.x")).otherwise(F.col("part_x")).alias("x"),
        F.when(dynamic, F.col("v.y")).otherwise(F.col("part_y")).alias("y"),
    )


def replay_statements(statements: DataFrame, kinds=(OVERWRITE, APPEND, INSERT)) -> DataFrame:
    """Final rows ``i, x, y`` of a table after applying the statement log in order.

    Order is ``issued_at``, ties by ``stmt_id``.  Partition values compare
    exactly; null ``y`` is a partition of its own.
    """
    log = statements.where(F.col("kind").isin(*kinds))
    rows = statement_rows(log).withColumn("_at", F.struct("issued_at", "stmt_id"))
    if OVERWRITE not in kinds:
        return rows.select("i", "x", "y")
    last = (
        log.where(F.col("kind") == OVERWRITE)
        .groupBy("part_x", "part_y")
        .agg(F.max(F.struct("issued_at", "stmt_id")).alias("_last"))
    )
    on = F.col("x").eqNullSafe(F.col("part_x")) & F.col("y").eqNullSafe(F.col("part_y"))
    kept = rows.join(last, on, "left").where(F.col("_last").isNull() | (F.col("_at") >= F.col("_last")))
    return kept.select("i", "x", "y")


def partition_counts(rows: DataFrame) -> DataFrame:
    """Per non-empty partition: rows and rows whose ``i`` is null."""
    return rows.groupBy("x", "y").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("i").isNull()).alias("n_null_i")
    )


def write_partitioned(rows: DataFrame, path: str, partition_by=("x", "y")) -> None:
    """Store rows as one directory per partition, replacing only the partitions present.

    Directories are named by :func:`recordflow.operators.sinks.with_folders`,
    and the partition columns are stored with the rows.

    A partition holding many rows is split over several writing tasks (see
    :func:`recordflow.operators.sinks.spread_by_partition`).
    """
    from recordflow.operators.sinks import spread_by_partition, with_folders

    stored, folders = with_folders(rows, partition_by)
    (
        spread_by_partition(stored, folders)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*folders)
        .parquet(path)
    )


def read_partitioned(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the rows of a partitioned folder back, in the columns that ``schema`` names."""
    return spark.read.schema(schema).parquet(path).select(*StructType.fromDDL(schema).names)
