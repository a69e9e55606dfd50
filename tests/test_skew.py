"""One first key holding a third of all pairs: every skew-sensitive operator against brute force."""

import bisect
import math

import pytest
from pyspark.sql import functions as F

from recordflow.operators import ordering, ranges

N = 90_000
HOT = 271828


@pytest.fixture(scope="module")
def skewed(spark):
    # Made-up pairs: a third share first key HOT (a tenth of those are one identical pair),
    # the rest spread over many keys; ids stand in for file and offset.
    ids = spark.range(N).withColumnRenamed("id", "byte_offset")
    hot = F.col("byte_offset") % 3 == 0
    first = F.when(hot, F.lit(HOT)).otherwise((F.xxhash64("byte_offset") % 5000).cast("int"))
    second = F.when(hot & (F.col("byte_offset") % 30 == 0), F.lit(0)).otherwise(
        (F.xxhash64(F.col("byte_offset") + 1) % 1_000_000).cast("int")
    )
    df = ids.select(F.lit("f").alias("src_file"), "byte_offset", first.alias("first_key"), second.alias("second_key"))
    return df.repartition(6).cache()


@pytest.fixture(scope="module")
def pairs_py(skewed):
    return sorted((r.first_key, r.second_key) for r in skewed.select("first_key", "second_key").collect())


def test_exact_bounds(skewed, pairs_py):
    got = [(r.bound_first, r.bound_second, r.n_before) for r in ranges.exact_bounds_frame(skewed, 16).orderBy("boundary").collect()]
    want = [(*pairs_py[b * N // 16], b * N // 16) for b in range(1, 16)]
    assert got == want


def test_total_order_balance_and_order(skewed, pairs_py):
    placed = ranges.total_order_sort(skewed, 16)
    parts = placed.rdd.glom().map(lambda rows: [(r.first_key, r.second_key) for r in rows]).collect()
    flat = [p for part in parts for p in part]
    assert sorted(flat) == pairs_py and flat == pairs_py
    assert max(len(p) for p in parts) <= 1.5 * N / 16
    assert sum(1 for p in parts if any(k == HOT for k, _ in p)) >= 4


def test_hot_group_complete_and_sorted(skewed, pairs_py):
    hot = [v for k, v in pairs_py if k == HOT]
    row = ordering.sorted_groups(skewed, "first_key", "second_key").where(F.col("first_key") == HOT).collect()[0]
    assert list(row.second_keys) == hot


def test_secondary_sort_positions(skewed, pairs_py):
    rows = ordering.secondary_sort(skewed.select("first_key", "second_key"), "first_key", "second_key").collect()
    hot = sorted((r.pos, r.second_key) for r in rows if r.first_key == HOT)
    assert [p for p, _ in hot] == list(range(1, len(hot) + 1))
    assert [v for _, v in hot] == [v for k, v in pairs_py if k == HOT]
