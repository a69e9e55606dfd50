"""Balanced shards, archives, mirrors, profiles, wiped runs and landing loads, on rows made up for the tests."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pytest

from recordflow.operators import balance, landing_tables, profiles, runs
from recordflow.plans import customer_jobs, customer_sql, pair_jobs, run_jobs, run_sql
from recordflow.sources import archive
from tests.conftest import assert_same_rows, data_dir


@pytest.mark.parametrize("sizes", [[], [1], [5] * 40, [1000, 3, 2, 1], [*([1] * 9000), 4000, 700, 80, 80]])
def test_shards_are_balanced(spark, sizes):
    keys = spark.createDataFrame(list(enumerate(sizes)), "k int, size long")
    placed = balance.balanced_shards(keys, "k", "size", 8)(keys).collect()
    assert sorted((r.k, r["size"]) for r in placed) == list(enumerate(sizes))
    loads = [sum(r["size"] for r in placed if r.shard == s) for s in range(8)]
    for shard in {r.shard for r in placed}:
        smallest = min(r["size"] for r in placed if r.shard == shard)
        assert loads[shard] <= min(loads) + smallest + 0.05 * sum(sizes) / 8


def test_balanced_report_has_every_key_once(spark, base):
    got = pair_jobs.balanced_sort_report(spark, base)
    sizes = pair_jobs.pair_group_sizes(spark, base).select("first_key", "n_pairs")
    assert sorted(map(tuple, got.select("first_key", "n_pairs").collect())) == sorted(map(tuple, sizes.collect()))
    assert {r.shard for r in got.select("shard").distinct().collect()} == set(range(16))


def test_archive_answers_from_the_files_that_can_hold_a_key(spark, scratch):
    records = [(f"k{i:03}", f"v{i}") for i in range(300)] + [("hot", str(i)) for i in range(500)] + [("", None), ("é", ""), ("é", None), ("K1", "x")]
    df = spark.createDataFrame(records, "k string, v string")
    archive.write_archive(df, f"{scratch}/a", "k", "v", parts=16)
    asked = ["k007", "hot", "", "é", "é", "k1", "zz", "k007"]
    keys = spark.createDataFrame([(k,) for k in asked], "k string")
    got = {r.k: (r.n_found, r.payloads) for r in archive.look_up(spark, f"{scratch}/a", keys, "k").collect()}
    want = {k: [v for key, v in records if key == k] for k in asked}
    assert got == {k: (len(vs), sorted(v for v in vs if v is not None)) for k, vs in want.items()}
    one = spark.createDataFrame([("k007",)], "k string")
    assert len(archive.files_with(spark, f"{scratch}/a", one, "k")) <= 2 < len(list(Path(scratch, "a/records").glob("part-*")))
    archive.write_archive(df.limit(0), f"{scratch}/none", "k", "v")
    assert [tuple(r) for r in archive.look_up(spark, f"{scratch}/none", one, "k").collect()] == [("k007", 0, [])]


def test_wiped_runs(spark):
    def at(minute):
        return None if minute is None else datetime(2026, 3, 1 + minute // 1440, minute // 60 % 24, minute % 60)

    rows = [
        (1, 1, "t", "append", "succeeded", 0, 3000), (2, 1, "t", " Overwrite", "failed", 5, 10), (3, 1, "t", "publish", "killed", 7, None),
        (4, 1, "t", "ignore", "succeeded", 6, 9), (5, 1, "t", "publish", "succeeded", 10, 2000), (6, 1, "u", "append", "succeeded", 1, 9),
        (7, 1, "t", "append", "failed", 3000, 3001), (8, 1, "t", None, "succeeded", 1, 2),
    ]
    attempts = spark.createDataFrame(
        [(*r[:5], at(r[5]), at(r[6])) for r in rows],
        "run_id long, attempt int, target string, save_mode string, status string, started_at timestamp_ntz, finished_at timestamp_ntz",
    )
    records = spark.createDataFrame([(1, 1), (1, 1), (2, 1)], "run_id long, attempt int")
    assert [tuple(r) for r in runs.wiped_runs(attempts, records).collect()] == [(1, 1, "t", 3, at(2000), 2)]


@pytest.mark.parametrize("sf", ["sf0.1", "odd"])
def test_wiped_runs_and_profiles_match_sql(spark, sf):
    assert_same_rows(run_jobs.runs_with_wiped_staging(spark, data_dir(sf)), run_sql.RUNS_WITH_WIPED_STAGING, data_dir(sf))
    assert_same_rows(customer_jobs.remote_column_profile(spark, data_dir(sf)), customer_sql.REMOTE_COLUMN_PROFILE, data_dir(sf))


def test_profile_of_odd_values(spark):
    df = spark.createDataFrame([(0.0, "é", 5), (-0.0, "", None), (float("nan"), None, 5), (float("nan"), "", -1)], "d double, s string, n long")
    got = {r.column_name: tuple(r)[2:] for r in profiles.column_profile(df, "t").collect()}
    assert got == {"d": (4, 0, 2, 2, None, None, None), "s": (4, 1, 2, 2, None, None, 2), "n": (4, 1, 2, 2, -1, 5, None)}
    none = profiles.column_profile(df.limit(0), "t").collect()
    assert sorted(r.column_name for r in none) == ["d", "n", "s"] and {r.n_rows for r in none} == {0}


def test_later_loads_add_new_files_once(spark, scratch, monkeypatch):
    def files(*rows):
        return spark.createDataFrame([(p, t.encode()) for p, t in rows], "path string, content binary")

    first = ("/f/dt=2026-01-01/a", "k v\nk v\nbad\n")
    later = [first, ("/f/dt=/b/c", "K \n x\n"), ("/g/a", "ü  z")]
    path = f"{scratch}/table"
    assert landing_tables.load_new_files(spark, path, files(first)) == 1

    def fails(*_):
        raise OSError("made to fail for the test")

    monkeypatch.setattr(landing_tables, "spread_by_partition", fails)
    with pytest.raises(OSError):
        landing_tables.load_new_files(spark, path, files(*later))
    monkeypatch.undo()
    assert [landing_tables.load_new_files(spark, path, files(*later)) for _ in range(2)] == [2, 0]
    assert sorted(map(tuple, landing_tables.read_loaded(spark, path).select("feed", "dt", "path", "line_no", "key", "value").collect()), key=str) == [
        ("/f", "", "/f/dt=/b/c", 2, "", "x"), ("/f", "2026-01-01", first[0], 1, "k", "v"), ("/f", "2026-01-01", first[0], 2, "k", "v"),
        ("/g", None, "/g/a", 1, "ü", ""),
    ]
    assert Path(path, "rejected/run=0").exists()
