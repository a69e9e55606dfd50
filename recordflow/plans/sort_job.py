"""The secondary-sort job over real text files.

Reads every line under ``input_path`` with Spark's splittable text source
(LF, CR and CRLF end lines; compressed files are read by extension), parses
integer pairs, and writes one report file per shard under ``output_path``: a
separator line before each group, then ``key<TAB>value`` lines in ascending
order.  In strict mode (the default) any malformed line fails the job and
nothing is published; otherwise malformed lines go to
``<output_path>_quarantine``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordflow.operators import ordering, pairs
from recordflow.operators.sinks import check_mode, save, write_report
from recordflow.session import path_exists
from recordflow.sources.landing import read_text_lines


def run_sort_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    shards: int = 1,
    strict: bool = True,
    mode: str = "error",
) -> DataFrame:
    """Run the job; returns the report lines ``shard, first_key, line_no, line`` that were written."""
    return sort_lines(read_text_lines(spark, input_path), output_path, shards, strict, mode)


def sort_lines(
    lines: DataFrame, output_path: str, shards: int, strict: bool = True, mode: str = "error", with_shard=None
) -> DataFrame:
    """The job over lines read before, in column ``line``; other columns go to the quarantine with it.

    Keys are placed by the multiply-by-127 rule, or by ``with_shard``, which adds a column ``shard`` to the pairs.
    """
    kept = check_mode(mode) in ("ignore", "errorifexists") and path_exists(lines.sparkSession, output_path)
    aside = not strict and not kept
    if aside:
        parsed, bad = pairs.pairs_and_quarantine(lines)
    else:
        parsed = pairs.parse_int_pairs(lines.select("line"), strict=strict)
    if with_shard:
        report = ordering.grouped_report(with_shard(parsed), "first_key", "second_key", shards, shard="shard")
    else:
        report = ordering.grouped_report(parsed, "first_key", "second_key", shards)
    write_report(report, output_path, mode=mode)  # refuses an existing target before anything is written
    if aside:
        save(bad, f"{output_path.rstrip('/')}_quarantine", "json", "append")
    return report
