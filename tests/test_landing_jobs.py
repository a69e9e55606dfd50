"""Landing-tree jobs: listings against DuckDB, lines against a plain Python reader."""

import gzip
import re
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from recordflow.plans import landing_jobs, landing_sql
from recordflow.sources import landing
from tests.conftest import assert_same_rows, data_dir, rows_of_spark


@pytest.mark.parametrize(
    "name,sql",
    [
        ("file_inventory", landing_sql.FILE_INVENTORY),
        ("directory_sizes", landing_sql.DIRECTORY_SIZES),
        ("stale_staging_files", landing_sql.STALE_STAGING_FILES),
    ],
)
def test_listing_jobs_match_sql(spark, base, name, sql):
    assert_same_rows(getattr(landing_jobs, name)(spark, base), sql, base)


def _plain_python_lines(base):
    """Lines of every data file by a direct, unoptimised reading of the rules."""
    t = pq.read_table(f"{base}/landing_files.parquet").to_pylist()
    out = []
    for r in t:
        p = r["path"]
        if r["is_dir"] or r["size_bytes"] <= 0 or re.search(r"(^|/)[_.]", p):
            continue
        data = r["content"]
        if p.endswith(".gz"):
            data = gzip.decompress(data)
        pos, no = 0, 0
        while pos < len(data):
            m = re.compile(rb"\r\n|\r|\n").search(data, pos)
            end = m.start() if m else len(data)
            text = data[pos:end]
            if pos == 0 and text.startswith(b"\xef\xbb\xbf"):
                text = text[3:]
            no += 1
            out.append((p, no, pos, text.decode("utf-8", "replace")))
            pos = m.end() if m else len(data)
    return out


def test_lines_match_plain_python_reader(spark, base):
    want = Counter(_plain_python_lines(base))
    got = rows_of_spark(landing_jobs.lines(spark, base))
    assert got == want


def test_count_and_profile_laws(spark, base):
    prof = landing_jobs.landing_file_profile(spark, base).collect()
    for r in prof:
        assert r.n_lines == r.n_lf + r.n_crlf + r.n_cr + (1 if r.unterminated else 0)
    total = landing_jobs.count_rows(spark, base).collect()[0]
    assert total.n_files == len(prof)
    assert total.n_rows == len(_plain_python_lines(base))


def test_split_and_quarantine_cover_every_line(spark, base):
    n_split = landing_jobs.split_key_value(spark, base).count()
    n_bad = landing_jobs.quarantine_key_value_lines(spark, base).count()
    assert n_split + n_bad == landing_jobs.lines(spark, base).count()


def _files(spark, files):
    return spark.createDataFrame([(p, bytearray(b)) for p, b in files], "path string, content binary")


def test_offsets_fixture(spark):
    files = [("f1", "a b\r\né x\n\nc d\re f".encode()), ("f2", "﻿1 2\n3 4\n".encode())]
    got = sorted((r.path, r.byte_offset, r.line) for r in landing.file_lines(_files(spark, files)).collect())
    assert got == [
        ("f1", 0, "a b"),
        ("f1", 5, "é x"),
        ("f1", 10, ""),
        ("f1", 11, "c d"),
        ("f1", 15, "e f"),
        ("f2", 0, "1 2"),
        ("f2", 7, "3 4"),
    ]


def test_gzip_and_terminator_only_files(spark):
    files = [("a.gz", gzip.compress(b"x y\r\n")), ("b", b"\n"), ("c", b"\r\r\n"), ("d", b"")]
    got = sorted((r.path, r.byte_offset, r.line) for r in landing.file_lines(_files(spark, files)).collect())
    assert got == [("a.gz", 0, "x y"), ("b", 0, ""), ("c", 0, ""), ("c", 1, "")]


def test_split_key_value_fixture(spark):
    from recordflow.operators.records import split_key_value

    df = spark.createDataFrame([(s,) for s in ["a b c", "a  b", " a", "a", "a ", "a\tb", ""]], "line string")
    got = sorted((r.key, r.value) for r in split_key_value(df).collect())
    assert got == [("", "a"), ("a", ""), ("a", "b")]
    with pytest.raises(Exception, match="fewer than two"):
        split_key_value(df, strict=True).collect()


def test_kv_groups_sort_by_bytes(spark):
    from recordflow.operators.ordering import sorted_groups

    df = spark.createDataFrame([("k", v) for v in ["é", "a", "B", "a"]], "key string, value string")
    assert [list(r.values) for r in sorted_groups(df, "key", "value", name="values").collect()] == [["B", "a", "a", "é"]]


def test_offset_lines_report_their_count(spark, base):
    import glob
    import json

    rendered = landing_jobs.format_offset_lines(spark, base)
    root = spark.conf.get("spark.checkpoint.dir")
    newest = max(glob.glob(f"{root}/recordflow/offset-lines-*"), key=lambda p: __import__("os").path.getmtime(p))
    count = json.loads(open(glob.glob(newest + "/_line_count/part-*")[0]).read())["n_lines"]
    assert count == rendered.count() == landing_jobs.lines(spark, base).count()
    assert spark.read.text(newest).count() == count


def test_kv_key_profile_agrees_with_groups(spark, base):
    prof = {r.key: r for r in landing_jobs.kv_key_profile(spark, base).collect()}
    groups = {r.key: list(r.values) for r in landing_jobs.kv_sorted_groups(spark, base).collect()}
    assert set(prof) == set(groups)
    for k, vals in groups.items():
        assert prof[k].n_values == len(vals) and prof[k].n_distinct_values == len(set(vals))
    assert abs(sum(r.share for r in prof.values()) - 1) < 1e-9


def _plain_python_pairs(base):
    out = []
    for path, no, _, line in _plain_python_lines(base):
        fields = line.rstrip(" ").split(" ")
        if len(fields) >= 2:
            out.append((path, no, fields[0], fields[1]))
    return out


def test_split_key_value_matches_python(spark, base):
    assert rows_of_spark(landing_jobs.split_key_value(spark, base)) == Counter(_plain_python_pairs(base))


def test_saved_pairs_match_python(spark, base):
    want = Counter(f"{k}\t{v}" for _, _, k, v in _plain_python_pairs(base))
    got = Counter(r.line for r in landing_jobs.save_key_value_pairs(spark, base).collect())
    assert got == want


def test_rendered_offsets_match_python(spark, base):
    want = Counter((p, off, f"{off},{line}") for p, _, off, line in _plain_python_lines(base))
    assert rows_of_spark(landing_jobs.format_offset_lines(spark, base)) == want


def test_kv_groups_match_python(spark, base):
    groups = {}
    for _, _, k, v in _plain_python_pairs(base):
        groups.setdefault(k, []).append(v)
    want = {k: sorted(v, key=lambda s: s.encode("utf-8")) for k, v in groups.items()}
    got = {r.key: list(r.values) for r in landing_jobs.kv_sorted_groups(spark, base).collect()}
    assert got == want


def test_invalid_utf8_lines_are_replaced(spark):
    # Made-up bytes: a valid line, a line with a stray continuation byte, a CR-ended line.
    files = [("bad", b"ok\n\x80x\ny\rz"), ("good", "é\n".encode())]
    got = sorted((r.path, r.byte_offset, r.line) for r in landing.file_lines(_files(spark, files)).collect())
    assert got == [("bad", 0, "ok"), ("bad", 3, "�x"), ("bad", 6, "y"), ("bad", 8, "z"), ("good", 0, "é")]


@pytest.mark.parametrize("split_bytes", ["128m", "20k"])
def test_compacted_files_keep_every_line_in_order(spark, base, scratch, split_bytes):
    from recordflow.operators.landing_folders import REPLACED, compact_folders

    want = {}
    for path, _, _, line in sorted(_plain_python_lines(base), key=lambda r: (r[0].encode(), r[1])):
        want.setdefault(path.rsplit("/", 1)[0], []).append(line)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)  # small splits cut the new files into many tasks
    try:
        rows = compact_folders(landing_jobs.read_lines(spark, base), scratch + "/out", file_bytes=50_000).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    got = {}
    for r in sorted(rows, key=lambda r: r.line_no):
        got.setdefault(r.dir, []).append(r.line)
        assert len(got[r.dir]) == r.line_no
    assert got == want
    replaced = {r.path for r in spark.read.parquet(f"{scratch}/out/{REPLACED}").collect()}
    assert replaced == {r[0] for r in _plain_python_lines(base)}
    for folder in Path(scratch, "out/files").glob("folder=*"):
        files = [p for p in folder.rglob("part-*")]
        assert len(files) <= -(-sum(p.stat().st_size for p in files) // 50_000)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_value_history_by_brute_force(spark, sf):
    base = data_dir(sf)
    modified = {r["path"]: r["modified_at"] for r in pq.read_table(f"{base}/landing_files.parquet").to_pylist()}
    last = {}
    for path, _, _, line in _plain_python_lines(base):
        fields = line.rstrip(" ").split(" ")
        if len(fields) > 1:
            feed = path.split("/dt=")[0] if "/dt=" in path else path.rsplit("/", 1)[0]
            last.setdefault((feed, fields[0]), {})[path] = fields[1]
    want = Counter()
    for (feed, key), values in last.items():
        runs = []
        for path in sorted(values, key=lambda p: (modified[p], p.encode())):
            if not runs or runs[-1][0] != values[path]:
                runs.append([values[path], modified[path], 0])
            runs[-1][2] += 1
        ends = [r[1] for r in runs[1:]] + [None]
        want.update((feed, key, i + 1, v, at, end, n) for i, ((v, at, n), end) in enumerate(zip(runs, ends)))
    assert rows_of_spark(landing_jobs.kv_value_history(spark, base)) == want
