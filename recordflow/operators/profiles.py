"""Profiles of a table's columns, for planning parallel reads and the types of a copy."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, LongType, StringType


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: rows, nulls, distinct values, rows of the most frequent value, range and text width.

    ``min_int`` and ``max_int`` are those of BIGINT columns, ``max_bytes`` the
    longest text in UTF-8 bytes.  Values compare exactly; a negative zero equals
    zero.  Values are counted before they are compared, so a frequent one is no single task's work.
    """
    columns = df.schema.fields

    def text(f):
        value = F.col(f"`{f.name}`")
        value = value + F.lit(0.0) if isinstance(f.dataType, (DoubleType, FloatType)) else value
        return F.struct(F.lit(f.name).alias("column_name"), value.cast("string").alias("value"))

    counted = df.select(F.inline(F.array(*map(text, columns)))).groupBy("column_name", "value").agg(F.count("*").alias("n"))
    known = F.when(F.col("value").isNotNull(), F.col("n"))
    per_column = counted.groupBy("column_name").agg(
        F.sum("n").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("n_null"),
        F.count("value").alias("n_distinct"),
        F.coalesce(F.max(known), F.lit(0)).alias("top_count"),
    )

    def limits(f):
        value, whole = F.col(f"`{f.name}`"), isinstance(f.dataType, LongType)
        none = F.lit(None).cast("bigint")
        return F.struct(
            F.lit(f.name).alias("limits_of"),
            (F.min(value) if whole else none).alias("min_int"),
            (F.max(value) if whole else none).alias("max_int"),
            (F.max(F.octet_length(value)).cast("bigint") if isinstance(f.dataType, StringType) else none).alias("max_bytes"),
        )

    widths = df.agg(F.array(*map(limits, columns)).alias("limits")).select(F.inline("limits"))
    joined = widths.join(per_column, F.col("limits_of") == F.col("column_name"), "left")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_rows", "n_null", "n_distinct", "top_count")]
    return joined.select(
        F.lit(table_name).alias("table_name"), F.col("limits_of").alias("column_name"), *counts, "min_int", "max_int", "max_bytes"
    )


def profiles(tables: dict[str, DataFrame]) -> DataFrame:
    """The profiles of several tables, by name."""
    return reduce(DataFrame.union, [column_profile(df, name) for name, df in tables.items()])
