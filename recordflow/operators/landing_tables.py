"""Landing feeds loaded into one table, a run at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators.lookups import broadcast_if_small
from recordflow.operators.records import load_key_values
from recordflow.operators.sinks import spread_by_partition, with_folders
from recordflow.session import checkpointed, list_names
from recordflow.sources.landing import file_lines

ROWS, FILES, REJECTED = "rows", "_loaded", "rejected"
ROW_SCHEMA = "feed string, dt string, path string, line_no bigint, key string, value string"


def feed_of(path: str) -> tuple[F.Column, F.Column]:
    """The feed and the date that a file's path names: the parts before and after its first ``/dt=``.

    Paths without one belong to the feed of their directory and have no date.
    """
    at = F.instr(path, "/dt=")
    directory = F.regexp_extract(path, "(?s)^(.*)/[^/]*$", 1)
    feed = F.when(at > 0, F.substring(F.col(path), F.lit(1), at - 1)).otherwise(directory)
    rest = F.substring(F.col(path), at + 4, F.length(path))
    return feed, F.when(at > 0, F.substring_index(rest, "/", 1))


def _runs(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the complete runs: those whose list of files is stored."""
    names = [n for n in list_names(spark, f"{path}/{FILES}") if n.startswith("run=")]
    return sorted(int(n[4:]) for n in names if "_SUCCESS" in list_names(spark, f"{path}/{FILES}/{n}"))


def load_new_files(spark: SparkSession, path: str, files: DataFrame) -> int:
    """Load the key/value pairs of those ``files`` that no earlier run loaded; returns how many files these were.

    Every run writes partitions of its own, and last the list of its files, which makes it
    count.  A run that failed before that is written anew by the next, so nothing is lost or doubled.
    Earlier runs' rows are neither read nor changed.  Rejected lines are set aside.
    """
    done = _runs(spark, path)
    if done:
        loaded = spark.read.schema("path string").parquet(*(f"{path}/{FILES}/run={n}" for n in done))
        files = files.join(broadcast_if_small(loaded), "path", "left_anti")
    names = checkpointed(files.select("path"))
    if not (count := names.count()):
        return 0
    run = f"run={max(done, default=-1) + 1}"
    lines = file_lines(files).select("path", "line_no", "line")
    feed, dt = feed_of("path")
    pairs = load_key_values(lines, f"{path}/{REJECTED}/{run}").withColumns({"feed": feed, "dt": dt})
    stored, folders = with_folders(pairs, ["feed", "dt"])
    spread_by_partition(stored, folders).write.mode("overwrite").partitionBy(*folders).parquet(f"{path}/{ROWS}/{run}")
    names.write.mode("overwrite").parquet(f"{path}/{FILES}/{run}")
    return count


def read_loaded(spark: SparkSession, path: str) -> DataFrame:
    """The rows of all complete runs; a filter on ``feed_folder`` or ``dt_folder`` reads only those partitions."""
    parts = [f"{path}/{ROWS}/run={n}" for n in _runs(spark, path)]
    if not parts:
        return spark.createDataFrame([], ROW_SCHEMA)
    return spark.read.schema(ROW_SCHEMA).option("basePath", f"{path}/{ROWS}").parquet(*parts)
