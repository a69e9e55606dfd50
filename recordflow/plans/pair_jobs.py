"""Batch jobs over ``pair_lines``: integer-pair lines as a line reader delivers them.

Each job takes ``(spark, base)`` where ``base`` is the folder holding the input
tables, reads ``pair_lines`` and returns a DataFrame.  Jobs that the sort job
writes out stage their output below the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.operators import balance, ordering, pairs
from recordflow.operators.lookups import broadcast_if_small
from recordflow.operators.sinks import write_quarantine
from recordflow.plans.sort_job import sort_lines
from recordflow.session import checkpointed, stored, table, work_dir

SORT_SHARDS = 3  # shards of the sort job's report
LOAD_SHARDS = 64  # shards for the shard-load study
BALANCED_SHARDS = 16  # files of the balanced report


def pair_lines(spark: SparkSession, base: str) -> DataFrame:
    """The pair-line table as the line reader delivered it."""
    return table(spark, base, "pair_lines")


LINE_IDS = ("src_file", "byte_offset")


def valid_pairs(spark: SparkSession, base: str, strict: bool = False, keep=LINE_IDS) -> DataFrame:
    """``*keep, first_key, second_key`` of every valid line.

    Jobs that need only the keys pass ``keep=()``, so the scan reads just the
    ``line`` column.
    """
    lines = pair_lines(spark, base).select(*keep, "line")
    return pairs.parse_int_pairs(lines, strict=strict)


def keys_only(spark: SparkSession, base: str) -> DataFrame:
    """``first_key, second_key`` of every valid line, reading only the text column."""
    return valid_pairs(spark, base, keep=())


def parse_int_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Every valid line as an integer pair; blank and malformed lines give no row."""
    return valid_pairs(spark, base)


def parse_int_pairs_strict(spark: SparkSession, base: str) -> DataFrame:
    """As ``parse_int_pairs`` but any malformed line fails the job."""
    return valid_pairs(spark, base, strict=True)


def quarantine_pair_lines(spark: SparkSession, base: str) -> DataFrame:
    """Malformed lines with file, offset and the failing token; also written to quarantine."""
    lines = pair_lines(spark, base).select("src_file", "byte_offset", "line")
    bad = pairs.quarantine_pair_lines(lines)
    return write_quarantine(bad, work_dir(spark, "pair-quarantine"))


def pair_lines_summary(spark: SparkSession, base: str) -> DataFrame:
    """One row of load totals: rows, distinct rows, files, blank, malformed, valid."""
    return pairs.pair_lines_summary(pair_lines(spark, base))


def pair_file_line_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per source file: rows, distinct lines, blank, malformed, valid, last offset, landing."""
    return pairs.pair_file_line_counts(pair_lines(spark, base))


def dedupe_replayed_lines(spark: SparkSession, base: str) -> DataFrame:
    """One row per ``(src_file, byte_offset)``: drops copies of a file delivered twice."""
    return pairs.dedupe_replayed_lines(pair_lines(spark, base)).select(
        "src_file", "byte_offset", "line", "landed_at"
    )


def late_pair_files(spark: SparkSession, base: str) -> DataFrame:
    """Files that landed on a later day than their ``batch=`` date, with delay and lines."""
    return pairs.late_pair_files(pair_lines(spark, base))


def write_lines(spark: SparkSession, base: str) -> DataFrame:
    """Write every line as text and return what reads back."""
    from recordflow.operators.sinks import write_lines as write

    out = work_dir(spark, "lines")
    write(pair_lines(spark, base), out, col="line", mode="error")
    return spark.read.text(out, lineSep="\n").withColumnRenamed("value", "line")


def secondary_sort(spark: SparkSession, base: str) -> DataFrame:
    """Valid pairs grouped by first key and numbered in second-key order.

    The sorted rows are written so that each first key's rows sit together in
    one file, ascending; the written rows are returned.
    """
    pairs_df = keys_only(spark, base)
    ordered = ordering.secondary_sort(pairs_df, "first_key", "second_key")
    out = work_dir(spark, "secondary-sort")
    ordered.write.mode("error").parquet(out)
    return spark.read.parquet(out)


def sorted_groups(spark: SparkSession, base: str) -> DataFrame:
    """One row per first key with all its second keys ascending, duplicates kept."""
    return ordering.sorted_groups(keys_only(spark, base), "first_key", "second_key")


def pair_group_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Per first key: pairs, smallest and largest second key, share of all pairs (skew)."""
    return ordering.group_sizes(keys_only(spark, base), "first_key", "second_key")


def shard_by_key(spark: SparkSession, base: str) -> DataFrame:
    """Per first key: its report shard among 3 by the multiply-by-127 rule, and its pairs."""
    return ordering.shard_counts(keys_only(spark, base), "first_key", SORT_SHARDS)


def shard_load(spark: SparkSession, base: str) -> DataFrame:
    """Per shard of 64: keys, pairs, report lines and largest key (how even the rule is)."""
    return ordering.shard_load(keys_only(spark, base), "first_key", LOAD_SHARDS)


def secondary_sort_report(spark: SparkSession, base: str, strict: bool = False) -> DataFrame:
    """The sort job: one report file per shard, malformed lines set aside; returns the files' lines.

    With ``strict`` any malformed line fails the job instead.
    """
    out = work_dir(spark, "sort-report")
    sort_lines(pair_lines(spark, base).select(*LINE_IDS, "line"), out, SORT_SHARDS, strict)
    return read_report(spark, out)


def balanced_sort_report(spark: SparkSession, base: str, strict: bool = False) -> DataFrame:
    """The sort job with 16 report files of nearly equal size; returns each key's pairs and its file.

    A key stays whole in one file.  Malformed lines are set aside, or fail the job with ``strict``.
    """
    keys = checkpointed(keys_only(spark, base).groupBy("first_key").agg(F.count("*").alias("n_pairs")))
    with_shard = balance.balanced_shards(keys, "first_key", "n_pairs", BALANCED_SHARDS)
    lines = pair_lines(spark, base).select(*LINE_IDS, "line")
    sort_lines(lines, work_dir(spark, "balanced-report"), BALANCED_SHARDS, strict, with_shard=with_shard)
    return with_shard(keys)


RANGE_SHARDS = 16  # shards of the global sort
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 42
MERGE_CUTOFF = "2026-04-15 00:00:00"  # rows landed from here on are merged into published groups


def total_order_sort(spark: SparkSession, base: str) -> DataFrame:
    """Sort all pairs into 16 ordered shard files and return the rows as read back."""
    from recordflow.operators import ranges

    parsed = stored(valid_pairs(spark, base), "parsed-pairs")  # read for the bounds and for the sort
    placed = ranges.total_order_sort(parsed, RANGE_SHARDS)
    out = work_dir(spark, "total-order")
    placed.select("first_key", "second_key", "shard").write.mode("error").parquet(out)
    return spark.read.parquet(out)


def exact_range_shard_bounds(spark: SparkSession, base: str) -> DataFrame:
    """The exact pairs cutting the sorted pairs into 16 equal range shards (radix selection)."""
    from recordflow.operators import ranges

    return ranges.exact_bounds_frame(keys_only(spark, base), RANGE_SHARDS)


def range_shard_bounds(spark: SparkSession, base: str) -> DataFrame:
    """Strictly ascending boundaries for 16 nearly equal range shards."""
    from recordflow.operators import ranges

    return ranges.distinct_bounds_frame(keys_only(spark, base), RANGE_SHARDS)


def sample_pairs(spark: SparkSession, base: str) -> DataFrame:
    """A repeatable 1% Bernoulli sample of the valid pairs, for planning and inspection."""
    from recordflow.operators import sketches

    return sketches.bernoulli_sample(valid_pairs(spark, base), SAMPLE_FRACTION, SAMPLE_SEED)


def approx_distinct_first_keys(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct first keys (stratified HyperLogLog++) and the exact pair count."""
    from recordflow.operators import sketches

    return sketches.approx_distinct(keys_only(spark, base), "first_key")


def approx_hot_first_keys(spark: SparkSession, base: str) -> DataFrame:
    """First keys holding at least 1% of the pairs, found in one bounded-memory pass."""
    from recordflow.operators import sketches

    return sketches.heavy_hitters(keys_only(spark, base).select("first_key"), "first_key", support=0.01)


def approx_second_key_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Median, 90th and 99th percentile second key of each first key with 1,000+ pairs."""
    from recordflow.operators import sketches

    return sketches.group_quantiles(keys_only(spark, base), "first_key", "second_key")


def incremental_sorted_groups(spark: SparkSession, base: str) -> DataFrame:
    """Publish the groups of earlier files, then merge the later files into them."""
    from recordflow.operators import incremental

    lines = pair_lines(spark, base)
    early = lines.where(F.col("landed_at") < F.lit(MERGE_CUTOFF).cast("timestamp_ntz"))
    late = lines.where(F.col("landed_at") >= F.lit(MERGE_CUTOFF).cast("timestamp_ntz"))
    out = work_dir(spark, "incremental-groups")

    def groups(df):
        parsed = pairs.parse_int_pairs(df.select("line"))
        return ordering.sorted_groups(parsed, "first_key", "second_key")

    incremental.publish_groups(groups(early), out, "first_key")
    incremental.merge_groups(spark, out, groups(late), "first_key", "second_keys")
    return incremental.read_groups(spark, out).select("first_key", "second_keys", "updated_in_merge")


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Report lines as the per-shard text files hold them: ``shard, first_key, line_no, line``.

    The shard is the part file's number.  ``line_no`` is a line's distance from
    the separator before it in the file, and a separator takes the key of the
    line after it, so misplaced lines show.

    Files are read in splits, once, and their lines stored: a second reading could find other splits.  Each learns from a
    small table of splits how far back the last separator lies and which key the next split starts with.
    """
    is_separator = F.col("line") == ordering.SEPARATOR
    key = F.when(~is_separator, F.split("line", "\t")[0]).cast("int")
    lines = spark.read.text(path, lineSep="\n").select(
        F.regexp_extract("_metadata.file_name", "^part-([0-9]+)", 1).cast("int").alias("shard"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("at"),
        F.col("value").alias("line"),
    )
    lines = stored(lines, "report-lines")
    splits = lines.withColumn("key", key).groupBy("shard", "split").agg(
        F.count("*").alias("lines"),
        F.min("at").alias("first"),
        (F.max(F.when(is_separator, F.col("at"))) - F.min("at")).alias("separator"),
        F.min_by("key", "at").alias("key"),
    )
    in_shard = Window.partitionBy("shard").orderBy("split")
    earlier = in_shard.rowsBetween(Window.unboundedPreceding, -1)
    counted = splits.withColumn("before", F.coalesce(F.sum("lines").over(earlier), F.lit(0)))
    last = F.max(F.col("before") + F.col("separator")).over(earlier) - F.col("before")
    own = F.struct("shard", "split").alias("own")
    starts = counted.select(own, "first", "lines", last.alias("last"), F.lead("key").over(in_shard).alias("next_key"))
    placed = lines.join(broadcast_if_small(checkpointed(starts)), F.struct("shard", "split") == F.col("own"))
    in_split = Window.partitionBy("shard", "split").orderBy("at")
    so_far = in_split.rowsBetween(Window.unboundedPreceding, 0)
    numbered = placed.withColumns({"key": key, "no": F.col("at") - F.col("first")})
    following = F.when(F.col("no") == F.col("lines") - 1, F.col("next_key")).otherwise(F.lead("key").over(in_split))
    return numbered.select(
        "shard",
        F.coalesce("key", following).alias("first_key"),
        (F.col("no") - F.coalesce(F.max(F.when(is_separator, F.col("no"))).over(so_far), "last")).alias("line_no"),
        "line",
    )


def restart_secondary_sort_report(spark: SparkSession, base: str) -> DataFrame:
    """The sort job stopped part-way and restarted; returns the report as read from its files.

    The first run fails in the task of the last shard after the other shards'
    tasks have written their output; the restart finds no success marker,
    removes the staging and redoes the job.
    """
    from recordflow.operators.sinks import restartable_write, write_report

    parsed = stored(keys_only(spark, base), "parsed-pairs")  # read by both runs
    report = ordering.grouped_report(parsed, "first_key", "second_key", SORT_SHARDS)
    out = work_dir(spark, "sort-report-restart")
    stop = F.when(F.col("shard") == SORT_SHARDS - 1, F.raise_error(F.lit("stopped part-way"))).otherwise(F.col("line"))
    try:
        write_report(report.withColumn("line", stop), out, mode="overwrite")
    except Exception as stopped:
        if "stopped part-way" not in str(stopped):
            raise
    restartable_write(report, out, lambda df, path: write_report(df, path, mode="overwrite"))
    restartable_write(report, out, lambda df, path: write_report(df, path, mode="overwrite"))
    return read_report(spark, out)


def report_shard_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Size of each report file of the sort job (3 shards): groups, lines and bytes."""
    return ordering.report_shard_sizes(keys_only(spark, base), "first_key", "second_key", SORT_SHARDS)
