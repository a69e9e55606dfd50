"""Record-level transforms: key/value splitting and rendering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.functions.text import kv_fields
from recordflow.operators.sinks import write_quarantine


def _with_fields(df: DataFrame, col: str) -> DataFrame:
    return df.withColumn("_f", kv_fields(F.col(col)))


def split_key_value(df: DataFrame, col: str = "line", strict: bool = False) -> DataFrame:
    """``key``, ``value``: the first two space-separated fields; the text column is dropped.

    Lines with fewer than two fields give no row, or fail the job with
    ``strict=True``.
    """
    fields = _with_fields(df, col)
    ok = F.size("_f") >= 2
    if strict:
        keep = F.when(~ok, F.raise_error(F.concat(F.lit("line has fewer than two fields: "), F.col(col)))).otherwise(ok)
    else:
        keep = ok
    return (
        fields.where(keep)
        .withColumn("key", F.col("_f")[0])
        .withColumn("value", F.col("_f")[1])
        .drop("_f", col)
    )


def rejected_key_value_lines(df: DataFrame, col: str = "line") -> DataFrame:
    """Lines that :func:`split_key_value` rejects, unchanged."""
    return _with_fields(df, col).where(F.size("_f") < 2).drop("_f")


def load_key_values(df: DataFrame, quarantine: str, col: str = "line", strict: bool = False) -> DataFrame:
    """The pairs of :func:`split_key_value`, after the rejected lines were written to ``quarantine``.

    With ``strict`` nothing is set aside: the first rejected line fails the job.
    """
    if not strict:
        write_quarantine(rejected_key_value_lines(df, col), quarantine)
    return split_key_value(df, col, strict)
