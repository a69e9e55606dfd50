"""Totals of pair files hold a short row for each stretch of a file, not one for every line."""

import datetime
import re

from pyspark.sql import functions as F

from recordflow.operators import pairs

SCHEMA = "src_file string, byte_offset long, landed_at timestamp_ntz, line string"
DAY = datetime.datetime(2026, 3, 5)


def _file(name, offsets, line="1 2"):
    return [(name, at, DAY, line) for at in offsets]


def test_file_totals_hold_no_row_for_every_line(spark):
    far = [0, 1, 63, 64, 511, 512, 2**31, 2**40 + 63, 2**62]
    rows = _file("b", far) + _file("b", far[::2]) + _file("b", [None, None], "x") + _file("c", [7], " ")
    got = pairs.pair_file_line_counts(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert sorted(tuple(r) for r in got.collect()) == [
        ("b", 16, 10, 0, 2, 14, 2**62, DAY),
        ("c", 1, 1, 1, 0, 0, 7, DAY),
    ]
    lines = spark.createDataFrame(_file("a", range(0, 80_000, 8)), SCHEMA)
    held = pairs.by_stretch(lines, F.count("*").alias("n_rows")).agg(F.count("*"), F.sum("n_rows"), F.sum("n_lines"))
    assert tuple(held.first()) == (157, 10_000, 10_000)


def test_summary_counts_lines_of_repeated_deliveries_once(spark):
    rows = 2 * _file("a", range(0, 4000, 8)) + _file("b", [0, 2**33], "1 x") + _file("b", [5], "")
    got = pairs.pair_lines_summary(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert tuple(got.first()) == (1003, 503, 2, 1, 2, 1000)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "keys=[src_file#" in plan and not re.search(r"keys=\[src_file#\d+, byte_offset#", plan)  # no group for every line


def test_late_files_count_lines_without_a_group_for_each(spark):
    rows = 2 * _file("in/batch=20260303/a", range(0, 4000, 8)) + _file("in/batch=20260305/b", [0])
    got = pairs.late_pair_files(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert [tuple(r) for r in got.collect()] == [("in/batch=20260303/a", datetime.date(2026, 3, 3), DAY, 2, 500)]
    assert not re.search(r"keys=\[src_file#\d+, byte_offset#", got._jdf.queryExecution().executedPlan().toString())
