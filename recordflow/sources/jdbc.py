"""Remote SQL tables over JDBC.

Reads are split into parallel range queries on a numeric column.  Spark's
JDBC source widens the first and last range to everything below and above the
bounds (and nulls), so the ranges together cover every row exactly once even
when the bounds are stale.  Writes use Spark's JDBC writer: rows are inserted
through typed, bound ``PreparedStatement`` parameters in batches, one
transaction per partition where the database supports transactions, so a task
that fails before its commit leaves nothing behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def column_bounds(spark: SparkSession, url: str, table: str, column: str, **options) -> tuple:
    """``(min, max)`` of ``column``, computed by the database."""
    query = f'SELECT MIN("{column}") AS lo, MAX("{column}") AS hi FROM {table}'
    row = spark.read.format("jdbc").options(url=url, query=query, **options).load().collect()[0]
    return row["lo"], row["hi"]


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str | None = None,
    query: str | None = None,
    partition_column: str | None = None,
    num_partitions: int | None = None,
    lower_bound=None,
    upper_bound=None,
    **options,
) -> DataFrame:
    """A remote table (or query result) with the column names and types of its metadata.

    With ``partition_column`` and ``num_partitions`` the read runs as that many
    parallel range queries; missing bounds are asked from the database first.
    A ``query`` such as ``SELECT * FROM t LIMIT 10`` is evaluated by the
    database, so a limit is applied before any row is transferred.
    """
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    reader = spark.read.format("jdbc").option("url", url).options(**options)
    reader = reader.option("dbtable", table) if table is not None else reader.option("query", query)
    if partition_column and num_partitions:
        if table is None:
            raise ValueError("partitioned reads need a table")
        if lower_bound is None or upper_bound is None:
            lower_bound, upper_bound = column_bounds(spark, url, table, partition_column, **options)
        if lower_bound is None:
            return reader.load()
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(int(upper_bound) + 1))
            .option("numPartitions", str(num_partitions))
        )
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 1000, **options) -> None:
    """Append ``df`` to a remote table in batches of at most ``batch_size`` rows."""
    (
        df.write.format("jdbc")
        .mode("append")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", str(batch_size))
        .option("isolationLevel", options.pop("isolationLevel", "READ_COMMITTED"))
        .options(**options)
        .save()
    )
