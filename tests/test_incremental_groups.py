"""Merging into published groups, on small rows made up for the tests."""

import os
from collections import defaultdict
from pathlib import Path

from recordflow.operators import incremental


def _files(root):
    return {p: p.stat().st_mtime_ns for p in Path(root).rglob("*.parquet")}


def test_a_merge_writes_only_changed_groups(spark, scratch):
    out = scratch + "/groups"
    schema = "k int, vs array<int>"
    incremental.publish_groups(spark.createDataFrame([(k, [1, 5]) for k in range(6000)] + [(None, [2])], schema), out, "k")
    before = _files(out)
    new = spark.createDataFrame([(k, [3]) for k in range(4000, 8000)] + [(None, [1])], schema)
    incremental.merge_groups(spark, out, new, "k", "vs")
    after = _files(out)
    assert before.items() <= after.items()
    added = spark.read.parquet(*(str(p) for p in after.keys() - before.keys()))
    assert added.count() == 4001
    got = {r.k: (r.vs, r.updated_in_merge) for r in incremental.read_groups(spark, out).collect()}
    assert len(got) == 8001 and got[0] == ([1, 5], False) and got[4000] == ([1, 3, 5], True) and got[7999] == ([3], True)
    assert got[None] == ([1, 2], True)


def test_merges_keep_unchanged_groups_and_gather_versions(spark, scratch):
    path, want = scratch + "/groups", defaultdict(list)

    def groups(rows):
        for key, values in rows:
            want[key] = sorted(want[key] + values)
        return spark.createDataFrame(rows, "k int, vs array<int>")

    incremental.publish_groups(groups([(1, [1, 2]), (2, [3]), (3, [4])]), path, "k")
    batches = [[(2, [9, 1]), (4, [7])], [(2, [0])], [(5, [5, 5])], [(1, [0]), (4, [1])], [(6, [6])]]
    for n, rows in enumerate(batches, 1):
        incremental.merge_groups(spark, path, groups(rows), "k", "vs")
        got = {r.k: (r.vs, r.updated_in_merge) for r in incremental.read_groups(spark, path).collect()}
        assert {k: vs for k, (vs, _) in got.items()} == want and not got[3][1]
    folders = {f for f in os.listdir(path) if "=" in f}
    assert folders == {"base=0", "base=4", *(f"changed={n}" for n in range(1, 6))}
    changed = spark.read.parquet(f"{path}/changed=2").collect()
    assert [(r.k, r.vs) for r in changed] == [(2, [0, 1, 3, 9])]


def test_merges_do_not_move_published_groups(spark, scratch):
    path = scratch + "/groups"
    rows = [(i, [i]) for i in range(500)]
    incremental.publish_groups(spark.createDataFrame(rows, "k int, vs array<int>"), path, "k")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        new = spark.createDataFrame([(1, [0]), (999, [1])], "k int, vs array<int>")
        incremental.merge_groups(spark, path, new, "k", "vs")
        merged = incremental.merged_groups(spark, path, new, "k", "vs")
        plan = merged._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange") == 1 and plan.count("SortMergeJoin") == 2
        read = incremental.read_groups(spark, path)
        assert "Exchange" not in read._jdf.queryExecution().executedPlan().toString() and read.count() == 501
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
