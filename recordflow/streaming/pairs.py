"""Streaming jobs over integer-pair lines as they land.

* :func:`validate` diverts malformed lines to a quarantine and passes valid
  pairs on, both through exactly-once file sinks;
* :func:`pair_counts` keeps a running count and latest landing time per first
  key;
* :func:`sorted_group_counts` keeps, per ``(first_key, second_key)``, how often
  the pair was seen.  State is keyed by the whole pair, so a hot first key is
  spread over many state partitions; the sorted lists are expanded from these
  counts when read.

Nothing is dropped for arriving late: there is no watermark, and every
update is kept until a later batch supersedes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.tokens import BAD_FIRST, BAD_SECOND, VALID, classify_pairs
from recordflow.operators.ordering import groups_from_counts
from recordflow.streaming.common import read_upserts, run_available, upsert_writer

PAIR_LINE_SCHEMA = "src_file string, byte_offset bigint, line string, landed_at timestamp_ntz"
PAIR_COUNT_KEYS, PAIR_COUNT_VALUES = ["first_key"], ["n_pairs", "last_landed_at"]
GROUP_COUNT_KEYS, GROUP_COUNT_VALUES = ["first_key", "second_key"], ["n"]


def validate(lines: DataFrame, quarantine: str, valid: str, checkpoint: str) -> None:
    """Split a stream of lines into quarantined lines and valid pairs."""

    def write(batch: DataFrame, batch_id: int) -> None:
        classified = classify_pairs(batch).persist()
        bad = classified.where(F.col("status").isin(BAD_FIRST, BAD_SECOND)).select(
            "src_file", "byte_offset", "line", F.col("status").alias("reason")
        )
        bad.write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")
        good = classified.where(F.col("status") == VALID).select(
            "src_file", "byte_offset", "first_key", "second_key", "landed_at"
        )
        good.write.mode("overwrite").parquet(f"{valid}/batch_id={batch_id}")
        classified.unpersist()

    run_available(lines.writeStream.foreachBatch(write), checkpoint)


def pair_counts(lines: DataFrame, out: str, checkpoint: str) -> None:
    """Running ``n_pairs`` and ``last_landed_at`` per first key, as per-batch upserts."""
    classified = classify_pairs(lines).where(F.col("status") == VALID)
    counts = classified.groupBy("first_key").agg(
        F.count(F.lit(1)).alias("n_pairs"), F.max("landed_at").alias("last_landed_at")
    )
    writer = upsert_writer(out, PAIR_COUNT_KEYS, PAIR_COUNT_VALUES)
    run_available(counts.writeStream.outputMode("update").foreachBatch(writer), checkpoint)


def read_pair_counts(spark: SparkSession, out: str) -> DataFrame:
    """Current running counts per first key, from the newest snapshot and later batches."""
    return read_upserts(spark, out, PAIR_COUNT_KEYS, PAIR_COUNT_VALUES)


def sorted_group_counts(lines: DataFrame, out: str, quarantine: str, checkpoint: str) -> None:
    """Running counts per pair for the sorted groups; malformed lines go to quarantine."""

    classified = classify_pairs(lines)
    counts = (
        classified.where(F.col("status") == VALID)
        .groupBy("first_key", "second_key")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    bad = classified.where(F.col("status").isin(BAD_FIRST, BAD_SECOND)).select(
        "src_file", "byte_offset", "line", F.col("status").alias("reason")
    )
    run_available(bad.writeStream.format("parquet").option("path", quarantine), checkpoint + "/quarantine")
    writer = upsert_writer(out, GROUP_COUNT_KEYS, GROUP_COUNT_VALUES)
    run_available(counts.writeStream.outputMode("update").foreachBatch(writer), checkpoint + "/groups")


def read_sorted_groups(spark: SparkSession, out: str) -> DataFrame:
    """The sorted groups as of the last committed batch."""
    latest = read_upserts(spark, out, GROUP_COUNT_KEYS, GROUP_COUNT_VALUES)
    return groups_from_counts(latest, "first_key", "second_key", "n")
