"""Text files read in one split and in many give the same lines; the files are made up for the test."""

from __future__ import annotations

import gzip
import random
from collections import Counter
from pathlib import Path

import pytest

from recordflow.operators import delimited, records
from recordflow.operators.sinks import write_compressed, write_lines
from recordflow.plans.pair_jobs import read_report
from recordflow.sources.landing import binary_files, file_lines


@pytest.fixture()
def split_bytes(spark):
    """Set the size of splits; restored afterwards."""
    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]
    before = {n: spark.conf.get(n) for n in names}

    def set_to(size):
        spark.conf.set(names[0], str(size))
        spark.conf.set(names[1], "0")

    yield set_to
    for n, value in before.items():
        spark.conf.set(n, value)


def test_quoted_records_do_not_depend_on_splits(spark, scratch, split_bytes):
    draw = random.Random(8)
    texts = ["", None, "plain", 'say "hi"', "a,b", "two\r\nlines", '"\r\n"', "\r\n\r\n", " x ", "long " * 40]
    rows = [(str(i), draw.choice(texts), draw.choice(texts)) for i in range(400)]
    df = spark.createDataFrame(rows, "id string, a string, b string").coalesce(2)
    delimited.export_delimited(df, f"{scratch}/csv", "DEFAULT")
    for size in (1 << 27, 900):
        split_bytes(size)
        back = delimited.read_delimited(spark, f"{scratch}/csv", "DEFAULT", df.columns)
        assert Counter(map(tuple, back.collect())) == Counter(rows)


def test_reports_do_not_depend_on_splits(spark, scratch, split_bytes):
    groups = {3: 1, 7: 60, 9: 2, 12: 200, 13: 1}
    report = [line for key, n in groups.items() for line in ("-" * 48, *(f"{key}\t{i}" for i in range(n)))]
    want = [(key, i) for key, n in groups.items() for i in range(n + 1)]
    report[5], report[63] = report[63], report[5]  # a separator and a value changed places
    Path(scratch, "part-00002.txt").write_text("\n".join(report) + "\n")
    split_bytes(1 << 27)
    whole = Counter(map(tuple, read_report(spark, scratch).collect()))
    assert sum(whole.values()) == len(want) and {(k, n) for _, k, n, _ in whole} != set(want)
    split_bytes(150)
    assert Counter(map(tuple, read_report(spark, scratch).collect())) == whole


def test_rejected_lines_are_set_aside_or_stop_the_job(spark, scratch):
    lines = spark.createDataFrame([("a b c",), ("a",), ("",), ("a\tb",), ("a  b",)], "line string")
    pairs = records.load_key_values(lines, f"{scratch}/rejected")
    assert [tuple(r) for r in pairs.collect()] == [("a", "b"), ("a", "")]
    assert sorted(r.line for r in spark.read.schema("line string").json(f"{scratch}/rejected").collect()) == ["", "a", "a\tb"]
    with pytest.raises(Exception, match="fewer than two fields"):
        records.load_key_values(lines, f"{scratch}/none", strict=True).collect()
    assert not Path(scratch, "none").exists()
