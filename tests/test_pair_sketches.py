"""Range shards, sketches and incremental groups: exact SQL where it exists, laws otherwise."""

import math
from collections import Counter

import pytest

from recordflow.operators import ranges
from recordflow.plans import pair_jobs, pair_sql
from tests.conftest import assert_same_rows, rows_of_duckdb


def _exact_pairs(base):
    return rows_of_duckdb(pair_sql.VALID_PAIRS + "SELECT first_key, second_key FROM pairs", base)


@pytest.mark.parametrize(
    "name,sql",
    [
        ("exact_range_shard_bounds", pair_sql.EXACT_RANGE_SHARD_BOUNDS),
        ("incremental_sorted_groups", pair_sql.INCREMENTAL_SORTED_GROUPS),
    ],
)
def test_job_matches_sql(spark, base, name, sql):
    assert_same_rows(getattr(pair_jobs, name)(spark, base), sql, base)


def test_total_order_sort_laws(spark, base):
    rows = pair_jobs.total_order_sort(spark, base).collect()
    want = _exact_pairs(base)
    assert Counter((r.first_key, r.second_key) for r in rows) == want
    total = sum(want.values())
    ordered = sorted(rows, key=lambda r: (r.first_key, r.second_key))
    shards = [r.shard for r in ordered]
    assert shards == sorted(shards)
    sizes = Counter(shards)
    assert max(sizes.values()) <= 1.5 * total / 16


def test_total_order_files_are_sorted_in_shard_order(spark):
    # Made-up pairs with one very large run of identical pairs.
    df = spark.createDataFrame(
        [("f", i, 5, 5) for i in range(4000)] + [("g", i, i % 97, -i) for i in range(4000)],
        "src_file string, byte_offset long, first_key int, second_key int",
    )
    placed = ranges.total_order_sort(df, 16)
    parts = placed.rdd.glom().map(lambda rows: [(r.shard, r.first_key, r.second_key) for r in rows]).collect()
    flat = [x for p in parts for x in p]
    assert [(a, b) for _, a, b in flat] == sorted((a, b) for _, a, b in flat)
    for i, p in enumerate(parts):
        assert all(s == i for s, _, _ in p)
    assert max(Counter(s for s, _, _ in flat).values()) <= 1.5 * len(flat) / 16


def test_range_bounds_balance(spark, base):
    bounds = [(r.bound_first, r.bound_second) for r in pair_jobs.range_shard_bounds(spark, base).orderBy("boundary").collect()]
    assert len(bounds) == 15 and bounds == sorted(set(bounds))
    pairs = sorted(_exact_pairs(base).elements())
    total = len(pairs)
    import bisect

    cuts = [0] + [bisect.bisect_left(pairs, b) for b in bounds] + [total]
    runs = Counter(pairs)
    for s in range(16):
        size = cuts[s + 1] - cuts[s]
        edge = max(runs[pairs[cuts[s]]] if cuts[s] < total else 0, runs[pairs[cuts[s + 1] - 1]] if cuts[s + 1] > 0 else 0)
        assert 0.8 * total / 16 - edge <= size <= 1.2 * total / 16 + edge


def test_distinct_within_two_percent(spark, base):
    got = pair_jobs.approx_distinct_first_keys(spark, base).collect()[0]
    want = list(rows_of_duckdb(pair_sql.APPROX_DISTINCT_FIRST_KEYS_EXACT, base))[0]
    assert got.n_pairs == want[1]
    assert abs(got.distinct_keys - want[0]) <= 0.02 * want[0]


def test_hot_keys_bounds(spark, base):
    counts = Counter(k for k, _ in _exact_pairs(base).elements())
    n = sum(counts.values())
    got = {r.first_key: r.est_pairs for r in pair_jobs.approx_hot_first_keys(spark, base).collect()}
    assert {k for k, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[k] >= 0.005 * n and abs(est - counts[k]) <= 0.001 * n for k, est in got.items())


def test_quantiles_rank_rule(spark, base):
    groups = {}
    for (k, v), c in _exact_pairs(base).items():
        groups.setdefault(k, []).extend([v] * c)
    got = pair_jobs.approx_second_key_quantiles(spark, base).collect()
    assert {r.first_key for r in got} == {k for k, v in groups.items() if len(v) >= 1000}
    for r in got:
        vals = sorted(groups[r.first_key])
        n = len(vals)
        assert r.n_pairs == n
        for q, col in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            import bisect

            lo, hi = bisect.bisect_left(vals, col) + 1, bisect.bisect_right(vals, col)
            target = math.ceil(q * n)
            assert lo <= hi and (lo - 0.01 * n <= target <= hi + 0.01 * n)


def test_sample_size_and_repeatability(spark, base):
    total = sum(_exact_pairs(base).values())
    a = pair_jobs.sample_pairs(spark, base).collect()
    b = pair_jobs.sample_pairs(spark, base).collect()
    assert Counter(map(tuple, a)) == Counter(map(tuple, b))
    assert abs(len(a) - 0.01 * total) <= 5 * math.sqrt(total * 0.01 * 0.99)
    src = rows_of_duckdb(pair_sql.PARSE_INT_PAIRS, base)
    assert not (Counter(map(tuple, a)) - src)
