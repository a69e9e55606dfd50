"""Streaming jobs: each reads its input table as a file stream, runs every
available micro-batch with a checkpoint, and returns the resulting state.

Calling a job again with the same ``out`` folder resumes from its checkpoint,
so input that arrived since is processed once and nothing earlier twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordflow.session import work_dir
from recordflow.streaming import landing as landing_stream
from recordflow.streaming import logs
from recordflow.streaming import pairs as pair_stream
from recordflow.streaming.common import read_stream


def _source(base: str, name: str) -> str:
    """A file pattern for table ``name``; it matches one parquet file or a folder of them."""
    return f"{base.rstrip('/')}/{{{name}}}.parquet"


def stream_validate_pair_lines(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Quarantine of malformed lines; valid pairs are passed on beside it."""
    out = out or work_dir(spark, "stream-validate")
    lines = read_stream(spark, _source(base, "pair_lines"), pair_stream.PAIR_LINE_SCHEMA)
    pair_stream.validate(lines, f"{out}/quarantine", f"{out}/valid", f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/quarantine").select("src_file", "byte_offset", "line", "reason")


def stream_pair_counts(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Running pair count and latest landing time per first key; late rows still count."""
    out = out or work_dir(spark, "stream-counts")
    lines = read_stream(spark, _source(base, "pair_lines"), pair_stream.PAIR_LINE_SCHEMA)
    pair_stream.pair_counts(lines, f"{out}/updates", f"{out}/_checkpoint")
    return pair_stream.read_pair_counts(spark, f"{out}/updates")


def stream_sorted_groups(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The sorted groups kept current as pair files land; malformed lines set aside."""
    out = out or work_dir(spark, "stream-groups")
    lines = read_stream(spark, _source(base, "pair_lines"), pair_stream.PAIR_LINE_SCHEMA)
    pair_stream.sorted_group_counts(lines, f"{out}/counts", f"{out}/quarantine", f"{out}/_checkpoint")
    return pair_stream.read_sorted_groups(spark, f"{out}/counts")


def stream_landing_lines(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Landing files ingested as a stream into byte-offset lines, each file exactly once."""
    out = out or work_dir(spark, "stream-landing")
    listing = read_stream(spark, _source(base, "landing_files"), landing_stream.LISTING_SCHEMA)
    landing_stream.landing_lines(listing, f"{out}/lines", f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/lines").select("path", "byte_offset", "line")


def stream_t1_statements(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Table t1 kept current as insert statements are logged, in their issued order."""
    out = out or work_dir(spark, "stream-t1")
    statements = read_stream(spark, _source(base, "t1_statements"), logs.T1_STATEMENT_SCHEMA)
    logs.maintain_t1(statements, f"{out}/t1", f"{out}/_checkpoint")
    return logs.read_t1(spark, f"{out}/t1")


def stream_publish_runs(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Targets kept current as job attempts finish; records wait for the final status."""
    out = out or work_dir(spark, "stream-runs")
    attempts = read_stream(spark, _source(base, "job_runs"), logs.JOB_RUN_SCHEMA)
    records = read_stream(spark, _source(base, "run_records"), logs.RUN_RECORD_SCHEMA)
    logs.maintain_targets(logs.run_events(attempts, records), f"{out}/targets", f"{out}/_checkpoint")
    return logs.read_targets(spark, f"{out}/targets")
