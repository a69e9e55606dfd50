"""The pair-line jobs against their DuckDB statements, plus hand-made edge cases."""

import pytest

from recordflow.operators import ordering, pairs
from recordflow.plans import pair_jobs, pair_sql
from tests.conftest import assert_same_rows

CASES = [
    ("parse_int_pairs", pair_sql.PARSE_INT_PAIRS),
    ("quarantine_pair_lines", pair_sql.QUARANTINE_PAIR_LINES),
    ("pair_lines_summary", pair_sql.PAIR_LINES_SUMMARY),
    ("pair_file_line_counts", pair_sql.PAIR_FILE_LINE_COUNTS),
    ("dedupe_replayed_lines", pair_sql.DEDUPE_REPLAYED_LINES),
    ("late_pair_files", pair_sql.LATE_PAIR_FILES),
    ("write_lines", pair_sql.WRITE_LINES),
    ("secondary_sort", pair_sql.SECONDARY_SORT),
    ("sorted_groups", pair_sql.SORTED_GROUPS),
    ("pair_group_sizes", pair_sql.PAIR_GROUP_SIZES),
    ("shard_by_key", pair_sql.SHARD_BY_KEY),
    ("shard_load", pair_sql.SHARD_LOAD),
    ("secondary_sort_report", pair_sql.SECONDARY_SORT_REPORT),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, base, name, sql):
    assert_same_rows(getattr(pair_jobs, name)(spark, base), sql, base)


FIXTURE_LINES = ["20 21", "3 10", "3\t2", "  20   -5  ", "7", "", " \t ", "3 2 junk", "-1 4", "+5 007"]


def _lines(spark, lines):
    return spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "byte_offset long, line string")


def test_parse_edge_cases(spark):
    got = sorted((r.first_key, r.second_key) for r in pairs.parse_int_pairs(_lines(spark, FIXTURE_LINES)).collect())
    assert got == sorted([(20, 21), (3, 10), (3, 2), (20, -5), (7, 0), (3, 2), (-1, 4), (5, 7)])


@pytest.mark.parametrize(
    "line,reason",
    [
        ("x 1", "bad_first"),
        ("1 x", "bad_second"),
        ("1.0 2", "bad_first"),
        ("1,2", "bad_first"),
        ("2147483648 0", "bad_first"),
        ("1 -2147483649", "bad_second"),
        ("١ 2", "bad_first"),
        ("1\u000b2", "bad_first"),
    ],
)
def test_malformed_lines_are_quarantined(spark, line, reason):
    bad = pairs.quarantine_pair_lines(_lines(spark, [line])).collect()
    assert [r.reason for r in bad] == [reason]
    with pytest.raises(Exception, match="malformed"):
        pairs.parse_int_pairs(_lines(spark, [line, "1 2"]), strict=True).collect()


def test_limits_and_zero_padding(spark):
    lines = ["-2147483648 2147483647", "000000000000000000000000000007 -0", "1 2 x y z"]
    got = sorted((r.first_key, r.second_key) for r in pairs.parse_int_pairs(_lines(spark, lines)).collect())
    assert got == [(-2147483648, 2147483647), (1, 2), (7, 0)]


def test_sorted_groups_fixture(spark):
    parsed = pairs.parse_int_pairs(_lines(spark, FIXTURE_LINES))
    got = {r.first_key: list(r.second_keys) for r in ordering.sorted_groups(parsed, "first_key", "second_key").collect()}
    assert got == {-1: [4], 3: [2, 2, 10], 5: [7], 7: [0], 20: [-5, 21]}


def test_shard_boundaries(spark):
    df = spark.createDataFrame([(k,) for k in [16909320, 16909321, 2147483647, -2147483648]], "k int")
    got = {r.k: r.shard for r in ordering.shard_by_key(df, "k", 3).collect()}
    assert got == {16909320: 0, 16909321: 0, 2147483647: 1, -2147483648: 2}


def test_report_files_per_shard(spark, scratch):
    from recordflow.operators.sinks import write_report

    parsed = pairs.parse_int_pairs(_lines(spark, FIXTURE_LINES))
    report = ordering.grouped_report(parsed, "first_key", "second_key", shards=3)
    out = scratch + "/report"
    write_report(report, out)
    import glob
    import os

    sep = "-" * 48
    files = {}
    for f in glob.glob(out + "/part-*"):
        shard = int(os.path.basename(f).split("-")[1])
        files[shard] = open(f, encoding="utf-8").read()
    assert files[0] == f"{sep}\n3\t2\n3\t2\n3\t10\n"
    assert files[1] == f"{sep}\n-1\t4\n{sep}\n7\t0\n"
    assert files[2] == f"{sep}\n5\t7\n{sep}\n20\t-5\n20\t21\n"
    assert os.path.exists(out + "/_SUCCESS")


def test_secondary_sort_plan_has_one_exchange(spark):
    parsed = pairs.parse_int_pairs(_lines(spark, FIXTURE_LINES))
    plan = ordering.secondary_sort(parsed, "first_key", "second_key")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_restarted_report_equals_one_run(spark, base):
    assert_same_rows(pair_jobs.restart_secondary_sort_report(spark, base), pair_sql.SECONDARY_SORT_REPORT, base)


def test_restart_removes_stale_staging_and_reuses_commit(spark, scratch):
    import os

    from recordflow.operators.sinks import restartable_write, write_lines

    df = spark.createDataFrame([("a",), ("b",)], "line string")
    out = scratch + "/job"
    stale = out + "/_temporary/0/task_202001010000_0001_m_000000"
    os.makedirs(stale)
    open(stale + "/part-stale", "w").write("stale\n")
    assert restartable_write(df, out, lambda d, p: write_lines(d, p, mode="overwrite"))
    assert not restartable_write(df, out, lambda d, p: write_lines(d, p, mode="overwrite"))
    assert sorted(r.value for r in spark.read.text(out).collect()) == ["a", "b"]
    assert not os.path.exists(out + "/_temporary")


def test_report_plan_has_one_exchange(spark):
    parsed = pairs.parse_int_pairs(_lines(spark, FIXTURE_LINES))
    report = ordering.grouped_report(parsed, "first_key", "second_key", shards=3)
    plan = report._jdf.queryExecution().executedPlan().toString()
    # one to sort in ranges, and one that takes the sorted lists to their shard
    assert plan.count("Exchange") == 2 and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_parse_stays_in_the_jvm(spark, base):
    plan = pair_jobs.valid_pairs(spark, base)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
    assert "ReadSchema: struct<src_file:string,byte_offset:bigint,line:string>" in plan


def test_report_shard_sizes_match_sql_and_files(spark, base, scratch):
    import glob
    import os

    from recordflow.operators.sinks import write_report

    sizes = pair_jobs.report_shard_sizes(spark, base)
    assert_same_rows(sizes, pair_sql.REPORT_SHARD_SIZES, base)
    report = ordering.grouped_report(pair_jobs.valid_pairs(spark, base), "first_key", "second_key", 3)
    write_report(report, scratch + "/r")
    on_disk = {int(os.path.basename(f).split("-")[1]): os.path.getsize(f) for f in glob.glob(scratch + "/r/part-*")}
    assert {r.shard: r.n_bytes for r in sizes.collect() if r.n_bytes} == on_disk


def test_key_jobs_scan_only_the_text_column(spark, base):
    for df in (pair_jobs.keys_only(spark, base), pair_jobs.sorted_groups(spark, base)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "ReadSchema: struct<line:string>" in plan
