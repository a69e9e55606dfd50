"""Batch jobs over ``landing_files``: a landing directory tree with each file's bytes.

Every job takes ``(spark, base)`` and reads ``<base>/landing_files.parquet``.
The same operators work on a real directory through
``recordflow.sources.landing.binary_files``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.text import format_lines
from recordflow.operators import landing_folders, landing_tables, ordering, records
from recordflow.operators.sinks import key_value_lines, write_lines, write_quarantine
from recordflow.session import table, work_dir
from recordflow.sources import landing


#: Files changed from here on arrive after the first load.
LOADED_LATER_FROM = "2026-04-15 00:00:00"


def listing(spark: SparkSession, base: str) -> DataFrame:
    """The landing listing: one row per file or directory, with file bytes."""
    return table(spark, base, "landing_files")


def data_files(spark: SparkSession, base: str) -> DataFrame:
    """The data files of the landing tree (no directories, empty or hidden files)."""
    return landing.data_files(listing(spark, base))


def lines(spark: SparkSession, base: str) -> DataFrame:
    """``path, line_no, byte_offset, line`` of every data file."""
    return landing.file_lines(data_files(spark, base))


def file_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Data files with name, length and modification time, for checking what landed."""
    return landing.file_inventory(listing(spark, base))


def directory_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Per directory: data files held directly, their bytes and the newest file."""
    return landing.directory_sizes(listing(spark, base))


def stale_staging_files(spark: SparkSession, base: str) -> DataFrame:
    """Files under ``_temporary`` left by stopped jobs, with the output they belong to."""
    return landing.stale_staging_files(listing(spark, base))


def landing_file_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per data file: gzip, BOM, terminator kinds, unterminated end, lines, UTF-8 validity."""
    return landing.file_profile(data_files(spark, base))


def count_rows(spark: SparkSession, base: str) -> DataFrame:
    """``n_files, n_rows``: data files and their lines, empty lines included."""
    return landing_file_profile(spark, base).agg(
        F.count(F.lit(1)).alias("n_files"), F.coalesce(F.sum("n_lines"), F.lit(0)).cast("bigint").alias("n_rows")
    )


def read_lines(spark: SparkSession, base: str) -> DataFrame:
    """``path, line_no, line`` of every data file, empty lines included, gzip decompressed."""
    return lines(spark, base).select("path", "line_no", "line")


def read_lines_with_offsets(spark: SparkSession, base: str) -> DataFrame:
    """``path, byte_offset, line``: each line with the byte where it starts in its file."""
    return lines(spark, base).select("path", "byte_offset", "line")


def format_offset_lines(spark: SparkSession, base: str) -> DataFrame:
    """Each line rendered as ``<byte_offset>,<line>``, written as text, with the total line count.

    The count is gathered by a Spark observation while the lines are written,
    so it costs no second pass, and is stored beside them in ``_line_count``.
    """
    rendered = lines(spark, base).select(
        "path", "byte_offset", format_lines(["byte_offset", "line"], sep=",").alias("rendered")
    )
    out = work_dir(spark, "offset-lines")
    observed = Observation("line_count")
    write_lines(rendered.observe(observed, F.count(F.lit(1)).alias("n_lines")), out, "rendered", "error")
    total = observed.get["n_lines"]
    spark.createDataFrame([(total,)], "n_lines bigint").coalesce(1).write.json(f"{out}/_line_count")
    return rendered


def key_values(spark: SparkSession, base: str) -> DataFrame:
    """``path, line_no, key, value`` of every line with at least two fields; others are skipped."""
    return records.split_key_value(lines(spark, base).select("path", "line_no", "line"))


def split_key_value(spark: SparkSession, base: str, strict: bool = False) -> DataFrame:
    """Every line's key and value; lines with fewer than two fields are set aside, or fail the job with ``strict``."""
    numbered = lines(spark, base).select("path", "line_no", "line")
    return records.load_key_values(numbered, work_dir(spark, "kv-rejected"), strict=strict)


def quarantine_key_value_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines with fewer than two fields, written to a quarantine folder and read back."""
    rejected = records.rejected_key_value_lines(lines(spark, base).select("path", "line_no", "line"))
    return write_quarantine(rejected, work_dir(spark, "kv-quarantine"))


def kv_sorted_groups(spark: SparkSession, base: str) -> DataFrame:
    """Each key with all its values in ascending byte order, duplicates kept."""
    return ordering.sorted_groups(key_values(spark, base), "key", "value", name="values")


def save_key_value_pairs(spark: SparkSession, base: str, mode: str = "error") -> DataFrame:
    """Write ``key<TAB>value`` lines under a save mode and return what reads back."""
    out = work_dir(spark, "kv-pairs")
    pairs = key_value_lines(key_values(spark, base), "key", "value")
    write_lines(pairs, out, "line", mode)
    return spark.read.text(out, lineSep="\n").select(F.col("value").alias("line"))


def kv_key_profile(spark: SparkSession, base: str) -> DataFrame:
    """Skew of the key/value feed: per key, its values, distinct values, files and share of all pairs."""
    return ordering.key_profile(key_values(spark, base), "key", "value")


def compact_landing_files(spark: SparkSession, base: str) -> DataFrame:
    """The lines of every landing directory merged into few large text files, as read back from them."""
    return landing_folders.compact_folders(read_lines(spark, base), work_dir(spark, "compacted-landing"))


def kv_value_history(spark: SparkSession, base: str) -> DataFrame:
    """Each value that a key of a landing feed took, from when until when, and which is current."""
    return landing_folders.value_history(key_values(spark, base), data_files(spark, base))


def load_landing_table(spark: SparkSession, base: str) -> DataFrame:
    """The feeds' pairs in a table by feed and date: earlier files first, later ones added, and a run that finds nothing."""
    out, files = work_dir(spark, "landing-table"), data_files(spark, base)
    early = files.where(F.col("modified_at") < F.lit(LOADED_LATER_FROM).cast("timestamp_ntz"))
    for landed in early, files, files:
        landing_tables.load_new_files(spark, out, landed)
    return landing_tables.read_loaded(spark, out).select("feed", "dt", "path", "line_no", "key", "value")
