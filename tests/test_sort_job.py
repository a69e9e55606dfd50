"""The sort job on real text files."""

import glob
import os

import pytest

from recordflow.plans.sort_job import run_sort_job

SEP = "-" * 48


def _inputs(root):
    os.makedirs(root)
    with open(root + "/a.txt", "wb") as fh:
        fh.write(b"20 21\r\n3 10\n3\t2\r  20   -5  \n7\n\n \t \n")
    with open(root + "/b.txt", "wb") as fh:
        fh.write(b"3 2 junk\n-1 4\n+5 007")


def _files(out):
    return {int(os.path.basename(f).split("-")[1]): open(f, encoding="utf-8").read() for f in glob.glob(out + "/part-*")}


def test_one_shard_gives_one_sorted_report(spark, scratch):
    _inputs(scratch + "/in")
    run_sort_job(spark, scratch + "/in", scratch + "/out")
    body = "".join(_files(scratch + "/out").values())
    assert body == f"{SEP}\n-1\t4\n{SEP}\n3\t2\n3\t2\n3\t10\n{SEP}\n5\t7\n{SEP}\n7\t0\n{SEP}\n20\t-5\n20\t21\n"
    assert os.path.exists(scratch + "/out/_SUCCESS")


def test_three_shards_and_modes(spark, scratch):
    _inputs(scratch + "/in")
    run_sort_job(spark, scratch + "/in", scratch + "/out", shards=3)
    files = _files(scratch + "/out")
    assert files[0] == f"{SEP}\n3\t2\n3\t2\n3\t10\n"
    assert files[1] == f"{SEP}\n-1\t4\n{SEP}\n7\t0\n"
    assert files[2] == f"{SEP}\n5\t7\n{SEP}\n20\t-5\n20\t21\n"
    with pytest.raises(Exception):
        run_sort_job(spark, scratch + "/in", scratch + "/out", shards=3)
    run_sort_job(spark, scratch + "/in", scratch + "/out", shards=1, mode="overwrite")
    assert len(_files(scratch + "/out")) == 1


def test_strict_failure_publishes_nothing(spark, scratch):
    _inputs(scratch + "/in")
    with open(scratch + "/in/c.txt", "w") as fh:
        fh.write("1 x\n")
    with pytest.raises(Exception, match="malformed"):
        run_sort_job(spark, scratch + "/in", scratch + "/out")
    assert not glob.glob(scratch + "/out/part-*") and not os.path.exists(scratch + "/out/_SUCCESS")
    run_sort_job(spark, scratch + "/in", scratch + "/lenient", strict=False)
    assert "1\tx" not in "".join(_files(scratch + "/lenient").values())
    bad = spark.read.json(scratch + "/lenient_quarantine").collect()
    assert [(r.line, r.reason) for r in bad] == [("1 x", "bad_second")]


def test_read_report_shows_lines_as_the_files_hold_them(spark, scratch):
    from recordflow.plans.pair_jobs import read_report

    _inputs(scratch + "/in")
    run_sort_job(spark, scratch + "/in", scratch + "/out", shards=3)

    def read(path):
        return sorted((r.shard, r.first_key, r.line_no, r.line) for r in read_report(spark, path).collect())

    want = [(0, 3, 0, SEP), (0, 3, 1, "3\t2"), (0, 3, 2, "3\t2"), (0, 3, 3, "3\t10")]
    assert read(scratch + "/out")[:4] == want
    os.makedirs(scratch + "/swapped")
    with open(scratch + "/swapped/part-00000.txt", "w") as fh:
        fh.write(f"{SEP}\n3\t10\n3\t2\n3\t2\n")  # made up: a report in wrong order
    assert read(scratch + "/swapped") != want


def test_table_job_sets_malformed_lines_aside(spark, scratch):
    from recordflow.plans import pair_jobs

    lines = [("f", 0, "2 1"), ("f", 4, "2 x"), ("f", 8, "1 5"), ("f", 12, "2 -1")]
    spark.createDataFrame(lines, "src_file string, byte_offset long, line string").write.parquet(scratch + "/pair_lines.parquet")
    pair_jobs.sort_lines(pair_jobs.pair_lines(spark, scratch), scratch + "/out", 1, strict=False)
    assert "".join(_files(scratch + "/out").values()) == f"{SEP}\n1\t5\n{SEP}\n2\t-1\n2\t1\n"
    assert [(r.src_file, r.byte_offset) for r in spark.read.json(scratch + "/out_quarantine").collect()] == [("f", 4)]
    with pytest.raises(Exception, match="malformed"):
        pair_jobs.secondary_sort_report(spark, scratch, strict=True)
