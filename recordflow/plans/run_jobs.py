"""Batch jobs over ``job_runs`` and ``run_records``: job attempts and the records they staged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators import runs
from recordflow.operators.sinks import publish as publish_dataset
from recordflow.operators.sinks import mark_success, spread_by_partition, with_folders
from recordflow.session import table, work_dir

RECORD_SCHEMA = "record_key string, payload string, run_id bigint, target string, exact_part_key string"
#: When the readers of the output targets last caught up.
CHANGES_SINCE = "2026-04-15 00:00:00"


def job_runs(spark: SparkSession, base: str) -> DataFrame:
    """The job-attempt table."""
    return table(spark, base, "job_runs")


def run_records(spark: SparkSession, base: str) -> DataFrame:
    """The records each attempt staged."""
    return table(spark, base, "run_records")


def store_targets(records: DataFrame, applied: DataFrame, out: str) -> DataFrame:
    """Store the ``records`` of all targets below the new folder ``out`` and read them back.

    One write stores them, each target in a folder of its own with partitions
    ``part_key=<value>``.  Folder names cannot tell an empty text from null, so the exact
    value is stored with each record.  Then each
    target gets a success marker if its ``applied`` attempts ask for one.
    """
    stored, (folder,) = with_folders(records.withColumn("exact_part_key", F.col("part_key")), ["target"])
    partitions = [folder, "part_key"]
    publish_dataset(spread_by_partition(stored, partitions), out, partitions, mark_success_file=False)
    marked, _ = with_folders(runs.success_markers(applied).where("has_success_marker"), ["target"])
    for row in marked.select(folder).toLocalIterator():
        mark_success(marked, f"{out}/{folder}={row[0]}")
    back = records.sparkSession.read.schema(RECORD_SCHEMA).parquet(out)
    return back.drop("part_key").withColumnRenamed("exact_part_key", "part_key")


def publish_targets(spark: SparkSession, base: str, out: str, modes=runs.ALL_MODES) -> DataFrame:
    """Apply all attempts in ``modes`` and store every target's final records below ``out``; read them back."""
    attempts = job_runs(spark, base)
    final = runs.final_records(attempts, run_records(spark, base), modes)
    return store_targets(final, runs.ordered_attempts(attempts, modes).where("applied"), out)


def replay_output_runs(spark: SparkSession, base: str) -> DataFrame:
    """Every target's final records after all attempts, stored once and read back."""
    return publish_targets(spark, base, work_dir(spark, "replayed-targets")).select(*runs.RECORD_COLUMNS)


def save(spark: SparkSession, base: str) -> DataFrame:
    """Final contents when only append, overwrite, error and ignore writes are applied, stored and read back."""
    stored = publish_targets(spark, base, work_dir(spark, "saved-targets"), runs.SAVE_MODES)
    return stored.select("target", "run_id", "part_key", "record_key", "payload")


def publish(spark: SparkSession, base: str) -> DataFrame:
    """Final contents when only publish writes are applied, stored by partition and read back."""
    stored = publish_targets(spark, base, work_dir(spark, "published-targets"), (runs.PUBLISH,))
    return stored.select(*runs.RECORD_COLUMNS)


def rollback_last_run(spark: SparkSession, base: str) -> DataFrame:
    """Every target as it was before its last applied write, stored as a new version and read back.

    The present version is not touched, so a rollback that fails leaves it as it was.
    """
    attempts = job_runs(spark, base)
    restored = runs.records_before_last_write(attempts, run_records(spark, base))
    stored = store_targets(restored, runs.without_last_write(attempts), work_dir(spark, "restored-targets"))
    return stored.select(*runs.RECORD_COLUMNS)


def output_changes_since(spark: SparkSession, base: str, since: str = CHANGES_SINCE) -> DataFrame:
    """What a reader who last looked at ``since`` has to add to and take from each target."""
    return runs.changes_since(job_runs(spark, base), run_records(spark, base), since)


def run_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Per run: attempts, the attempt that counts and what its write did to the target."""
    return runs.run_outcomes(job_runs(spark, base), run_records(spark, base))


def target_status(spark: SparkSession, base: str) -> DataFrame:
    """Per target after the replay: existence, records, partitions, last writer, marker."""
    return runs.target_status(job_runs(spark, base), run_records(spark, base))


def orphaned_staging_records(spark: SparkSession, base: str) -> DataFrame:
    """Staged records of failed or killed attempts, which cleanup must remove."""
    return runs.orphaned_staging_records(job_runs(spark, base), run_records(spark, base))


def runs_with_wiped_staging(spark: SparkSession, base: str) -> DataFrame:
    """Committed runs that lost staged output to other jobs on their target, to be run again."""
    return runs.wiped_runs(job_runs(spark, base), run_records(spark, base))
