"""Save modes, stale staging and published partitions on real folders."""

import os

import pytest

from recordflow.operators.sinks import publish, write_lines


def _lines(spark, path):
    return sorted(r.value for r in spark.read.text(path).collect()) if os.path.exists(path) else []


@pytest.mark.parametrize(
    "mode,want",
    [("append", ["new", "old"]), ("overwrite", ["new"]), ("ignore", ["old"])],
)
def test_modes_on_existing_target(spark, scratch, mode, want):
    old, new = (spark.createDataFrame([(v,)], "line string") for v in ("old", "new"))
    out = scratch + "/t"
    write_lines(old, out)
    write_lines(new, out, mode=mode)
    assert _lines(spark, out) == want


def test_error_and_unknown_modes_keep_target(spark, scratch):
    old, new = (spark.createDataFrame([(v,)], "line string") for v in ("old", "new"))
    out = scratch + "/t"
    write_lines(old, out)
    with pytest.raises(Exception):
        write_lines(new, out, mode="error")
    with pytest.raises(ValueError):
        write_lines(new, out, mode="replace")
    assert _lines(spark, out) == ["old"]
    fresh = scratch + "/fresh"
    with pytest.raises(ValueError):
        write_lines(new, fresh, mode="bogus")
    assert not os.path.exists(fresh)
    for mode in ("append", "overwrite", "error", "ignore"):
        target = f"{scratch}/absent-{mode}"
        write_lines(new, target, mode=mode)
        assert _lines(spark, target) == ["new"]


def test_append_removes_stale_task_output(spark, scratch):
    old, new = (spark.createDataFrame([(v,)], "line string") for v in ("old", "new"))
    out = scratch + "/t"
    write_lines(old, out)
    stale = out + "/_temporary/0/task_202001010000_0001_m_000000"
    os.makedirs(stale)
    with open(stale + "/part-stale", "w") as fh:
        fh.write("stale\n")
    write_lines(new, out, mode="append")
    assert _lines(spark, out) == ["new", "old"]
    assert not os.path.exists(out + "/_temporary")


def test_failed_append_changes_nothing(spark, scratch):
    from pyspark.sql import functions as F

    old = spark.createDataFrame([("old",)], "line string")
    out = scratch + "/t"
    write_lines(old, out)
    bad = spark.createDataFrame([("x",)], "line string").select(F.raise_error(F.lit("task failed")).cast("string").alias("line"))
    with pytest.raises(Exception):
        write_lines(bad, out, mode="append")
    assert _lines(spark, out) == ["old"]
    assert not os.path.exists(out + "/_temporary")


def test_publish_replaces_only_written_partitions(spark, scratch):
    out = scratch + "/t1"
    base = spark.createDataFrame([(1, 10, "a"), (2, 10, "a"), (1, 20, "b"), (2, 30, "c")], "i int, x int, y string")
    base.write.partitionBy("x", "y").parquet(out)
    os.remove(out + "/_SUCCESS")
    publish(spark.createDataFrame([(7, 20, "b")], "i int, x int, y string"), out, ["x", "y"])
    rows = sorted(tuple(r) for r in spark.read.parquet(out).select("i", "x", "y").collect())
    assert rows == [(1, 10, "a"), (2, 10, "a"), (2, 30, "c"), (7, 20, "b")]
    assert os.path.exists(out + "/_SUCCESS")
    os.remove(out + "/_SUCCESS")
    publish(spark.createDataFrame([(8, 20, "b")], "i int, x int, y string"), out, ["x", "y"], mark_success_file=False)
    assert not os.path.exists(out + "/_SUCCESS")
