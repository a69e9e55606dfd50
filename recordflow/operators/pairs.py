"""Parsing and validating integer-pair lines.

Input frames carry a text column (``line`` by default) and any identifying
columns, such as ``src_file`` and ``byte_offset``.  Nothing here shuffles
except the per-file and per-load summaries, which aggregate in two levels so
that a file holding a large share of all lines is still combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.functions.tokens import BAD_FIRST, BAD_SECOND, BLANK, VALID, classify_pairs
from recordflow.session import stored


def keep_rows(df: DataFrame, keep, cols) -> DataFrame:
    """Rows of ``df`` where ``keep`` holds, projected to ``cols``.

    The selection is a generator rather than a filter: a filter on a derived
    column is pushed below the projection that derives it and re-evaluates
    the whole token classification there, doubling the regex work per line.
    Columns carried through the generator are not pruned later, so callers
    select only the columns they need before parsing.
    """
    return df.select(F.inline(F.filter(F.array(F.struct(*cols)), lambda _: keep)))


def parse_int_pairs(df: DataFrame, col: str = "line", strict: bool = False) -> DataFrame:
    """Valid lines as ``first_key INT, second_key INT``; the text column is dropped.

    Blank lines give no row.  Malformed lines are left out, or, with
    ``strict=True``, fail the job: the check and the filter are one
    expression, so no malformed line can be skipped without being seen.
    """
    classified = classify_pairs(df, col)
    status = F.col("status")
    if strict:
        message = F.concat(F.lit("malformed integer-pair line: "), F.col(col))
        keep = F.when(status.isin(BAD_FIRST, BAD_SECOND), F.raise_error(message)).otherwise(
            status == VALID
        )
    else:
        keep = status == VALID
    cols = [c for c in classified.columns if c not in ("status", col)]
    return keep_rows(classified, keep, cols)


def quarantine_pair_lines(df: DataFrame, col: str = "line") -> DataFrame:
    """Malformed lines, unchanged, with ``reason`` 'bad_first' or 'bad_second'."""
    classified = classify_pairs(df, col).withColumnRenamed("status", "reason")
    cols = [c for c in classified.columns if c not in ("first_key", "second_key")]
    return keep_rows(classified, F.col("reason").isin(BAD_FIRST, BAD_SECOND), cols)


def pairs_and_quarantine(df: DataFrame, col: str = "line") -> tuple[DataFrame, DataFrame]:
    """The keys of valid lines and, as :func:`quarantine_pair_lines` gives them, the malformed lines, from one pass.

    The pass stores two numbers for each valid line and the text of malformed ones only.
    """
    malformed = F.struct(*df.columns, F.col("status").alias("reason"))
    malformed = F.when(F.col("status").isin(BAD_FIRST, BAD_SECOND), malformed).alias("malformed")
    kept = keep_rows(classify_pairs(df, col), F.col("status") != BLANK, ["first_key", "second_key", malformed])
    rows = stored(kept, "parsed-lines")
    valid = rows.where("malformed is null").select("first_key", "second_key")
    return valid, rows.where("malformed is not null").select("malformed.*")


def by_stretch(df: DataFrame, *aggs) -> DataFrame:
    """``aggs`` and ``n_lines``, the distinct byte offsets, per ``src_file`` and stretch of 512 bytes.

    Each offset is one bit of eight numbers, so tasks hold a short row for a stretch, not one for every line.
    """
    at = F.col("byte_offset")
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), at.bitwiseAND(F.lit(63)).cast("int"))
    word = F.shiftright(at, 6).bitwiseAND(F.lit(7))
    names = [f"_word{i}" for i in range(8)]
    words = [F.bit_or(F.when(word == i, bit).otherwise(F.lit(0).cast("bigint"))).alias(name) for i, name in enumerate(names)]
    stretches = df.groupBy("src_file", F.shiftright(at, 9).alias("_stretch")).agg(*aggs, *words)
    offsets = sum((F.bit_count(name) for name in names), F.lit(0).cast("bigint"))
    n_lines = F.when(F.col("_stretch").isNull(), 1).otherwise(offsets)  # lines without an offset count as one
    return stretches.withColumn("n_lines", n_lines).drop("_stretch", *names)


def pair_file_line_counts(df: DataFrame, col: str = "line") -> DataFrame:
    """Reconcile a load per source file: rows, distinct lines, blank, malformed, valid."""
    status = F.col("status")
    counts = by_stretch(
        classify_pairs(df.select("src_file", "byte_offset", "landed_at", col), col),
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.when(status == BLANK, 1).otherwise(0)).alias("n_blank"),
        F.sum(F.when(status.isin(BAD_FIRST, BAD_SECOND), 1).otherwise(0)).alias("n_malformed"),
        F.sum(F.when(status == VALID, 1).otherwise(0)).alias("n_valid"),
        F.max("byte_offset").alias("max_offset"),
        F.min("landed_at").alias("landed_at"),
    )
    sums = [F.sum(n).alias(n) for n in ("n_rows", "n_lines", "n_blank", "n_malformed", "n_valid")]
    return counts.groupBy("src_file").agg(*sums, F.max("max_offset").alias("max_offset"), F.min("landed_at").alias("landed_at"))


def pair_lines_summary(df: DataFrame, col: str = "line") -> DataFrame:
    """One row of load totals; repeated deliveries count once only in n_distinct and n_files."""
    return pair_file_line_counts(df, col).agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.sum("n_lines").cast("bigint").alias("n_distinct"),
        F.count(F.lit(1)).alias("n_files"),
        F.sum("n_blank").cast("bigint").alias("n_blank"),
        F.sum("n_malformed").cast("bigint").alias("n_malformed"),
        F.sum("n_valid").cast("bigint").alias("n_valid"),
    )


def dedupe_replayed_lines(df: DataFrame) -> DataFrame:
    """One row per ``(src_file, byte_offset)``; copies from a repeated delivery are dropped."""
    return df.dropDuplicates(["src_file", "byte_offset"])


def late_pair_files(df: DataFrame) -> DataFrame:
    """Files whose first landing is on a later day than the ``batch=yyyyMMdd`` of their path."""
    per_file = by_stretch(df, F.min("landed_at").alias("landed_at")).groupBy("src_file").agg(
        F.min("landed_at").alias("landed_at"), F.sum("n_lines").alias("n_lines")
    )
    batch = F.to_date(F.regexp_extract("src_file", "batch=([0-9]{8})", 1), "yyyyMMdd")
    landed_day = F.to_date("landed_at")
    return (
        per_file.withColumn("batch_date", batch)
        .where(landed_day > F.col("batch_date"))
        .select(
            "src_file",
            "batch_date",
            "landed_at",
            F.datediff(landed_day, F.col("batch_date")).cast("int").alias("days_late"),
            "n_lines",
        )
    )
