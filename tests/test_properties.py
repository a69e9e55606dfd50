"""Property tests: line splitting, CSV quoting and range placement against plain Python."""

import csv
import io
import os
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from recordflow.functions.delimited import DIALECTS
from recordflow.operators import delimited
from recordflow.sources import landing

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))


def _python_lines(data: bytes):
    out, pos = [], 0
    while pos < len(data):
        m = re.compile(rb"\r\n|\r|\n").search(data, pos)
        end = m.start() if m else len(data)
        text = data[pos:end]
        if pos == 0 and text.startswith(b"\xef\xbb\xbf"):
            text = text[3:]
        out.append((pos, text.decode("utf-8", "replace")))
        pos = m.end() if m else len(data)
    return out


@SETTINGS
@given(st.lists(st.binary(max_size=40) | st.sampled_from([b"\r", b"\n", b"\r\n", b"\xef\xbb\xbf", "é".encode()]), max_size=12))
def test_line_bounds_match_python(chunks):
    data = b"".join(chunks)
    starts, ends, _ = landing.line_bounds(data)
    got = []
    for i, (s, e) in enumerate(zip(starts.tolist(), ends.tolist())):
        text = data[s + 3 if (s == 0 and data.startswith(b"\xef\xbb\xbf")) else s : e]
        got.append((s, text.decode("utf-8", "replace")))
    assert got == _python_lines(data)


FIELD = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list('ab ,"\t\r\n#\\é-')), max_size=8))


@SETTINGS
@given(st.lists(st.tuples(FIELD, FIELD), min_size=1, max_size=6))
def test_python_csv_reads_back_quoted_dialects(spark, rows):
    df = spark.createDataFrame(rows, "a string, b string")
    for name in ("DEFAULT", "TDF"):
        recs = [r.record for r in delimited.export_records(df, name).collect()]
        text = "".join(r + "\r\n" for r in recs)
        parsed = list(csv.reader(io.StringIO(text, newline=""), delimiter=DIALECTS[name].delimiter))
        assert parsed == [[v if v is not None else "" for v in r] for r in rows]


def test_binary_listing_skips_hidden_empty_and_nested(spark, scratch):
    root = scratch + "/dir"
    os.makedirs(root + "/sub")
    for rel, data in {"a.txt": b"x", "empty": b"", "_meta": b"m", ".h": b"h", "sub/b.txt": b"yz"}.items():
        with open(os.path.join(root, rel), "wb") as fh:
            fh.write(data)
    flat = landing.file_inventory(landing.binary_files(spark, root, recursive=False))
    assert sorted(r.name for r in flat.collect()) == ["a.txt"]
    deep = landing.file_inventory(landing.binary_files(spark, root, recursive=True))
    assert sorted((r.name, r.length) for r in deep.collect()) == [("a.txt", 1), ("b.txt", 2)]


PAIRS = st.lists(st.tuples(st.integers(-(2**31), 2**31 - 1), st.integers(-(2**31), 2**31 - 1)), min_size=1, max_size=40)


@SETTINGS
@given(PAIRS, st.integers(1, 5))
def test_report_laws(spark, pairs, shards):
    from recordflow.operators.ordering import SEPARATOR, grouped_report

    df = spark.createDataFrame(pairs, "first_key int, second_key int")
    parts = grouped_report(df, "first_key", "second_key", shards).rdd.glom().collect()
    lines = [r for p in parts for r in p]
    assert len(lines) == len(pairs) + len({k for k, _ in pairs})
    homes = {}
    for i, part in enumerate(parts):
        for r in part:
            assert r.shard == i
            assert homes.setdefault(r.first_key, i) == i
        keys = [r.first_key for r in part if r.line != SEPARATOR]
        assert keys == sorted(keys)
    for k in {k for k, _ in pairs}:
        values = [int(r.line.split("\t")[1]) for p in parts for r in p if r.first_key == k and r.line_no > 0]
        assert values == sorted(v for kk, v in pairs if kk == k)


def test_plain_decimals_keep_every_digit(spark):
    from recordflow.functions.delimited import plain_decimal

    values = [1.2345678901234567e-5, 1e-19, 1e21, -4.9e-324, 1.7976931348623157e308, 12345678.5, 1e7, -1.25e9, 0.0, 3.5]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for r in df.select("v", plain_decimal(df.v).alias("t")).collect():
        assert float(r.t) == r.v and "E" not in r.t


def test_mysql_fields_keep_every_character(spark):
    from pyspark.sql import functions as F
    from recordflow.functions.delimited import DIALECTS, mysql_fields, record

    # Made-up values with every escape, in runs, and private-use characters.
    values = ["a\\", "\\\\n", "\\\n\\\t\\\\", "\t\t", "xy", None, "n\\r\\", "\r\n", "long " * 5000 + "\\t"]
    df = spark.createDataFrame([tuple(values)], ", ".join(f"c{i} string" for i in range(len(values))))
    line = record([F.col(c) for c in df.columns], DIALECTS["MYSQL"])
    assert df.select(mysql_fields(line).alias("f")).first().f == values


def test_only_spaces_are_trimmed_from_key_value_lines(spark):
    from pyspark.sql import functions as F
    from recordflow.functions.text import kv_fields

    lines = ["a  ", "a b\u0085", "a b  ", "k v\t"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    assert [r.f[:2] for r in df.select(kv_fields(F.col("line")).alias("f")).collect()] == [
        ["a", " "], ["a", "b\u0085"], ["a", "b"], ["k", "v\t"]
    ]


def test_empty_and_null_partition_values_stay_apart(spark, scratch):
    from recordflow.operators.tables import read_partitioned, write_partitioned

    rows = [(1, 10, ""), (2, 10, None), (3, None, "b "), (4, 10, "null"), (5, 10, "B ")]
    write_partitioned(spark.createDataFrame(rows, "i int, x int, y string"), scratch + "/t1")
    assert sorted(map(tuple, read_partitioned(spark, scratch + "/t1", "i int, x int, y string").collect())) == rows


def test_bounds_with_a_hot_large_key(spark):
    from bisect import bisect_left

    from recordflow.operators.ranges import distinct_bounds_frame

    pairs = sorted([(2_000_000_000, i * 7 - 9000) for i in range(8000)] + [(i - 500, i) for i in range(1000)])
    df = spark.createDataFrame(pairs, "first_key int, second_key int")
    bounds = [(r.bound_first, r.bound_second) for r in distinct_bounds_frame(df).orderBy("boundary").collect()]
    cuts = [0, *(bisect_left(pairs, b) for b in bounds), len(pairs)]
    assert all(0.8 * 9000 / 16 <= z - a <= 1.2 * 9000 / 16 for a, z in zip(cuts, cuts[1:]))
