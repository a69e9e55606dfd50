"""The t1 statement-log jobs against DuckDB, and the catalog insert operators."""

import pytest

from recordflow.operators import tables
from recordflow.plans import table_jobs, table_sql
from tests.conftest import assert_same_rows


@pytest.mark.parametrize(
    "name,sql",
    [
        ("overwrite_partition", table_sql.OVERWRITE_PARTITION),
        ("append_to_partition", table_sql.APPEND_TO_PARTITION),
        ("insert_dynamic", table_sql.INSERT_DYNAMIC),
        ("replay_t1_statements", table_sql.REPLAY_T1_STATEMENTS),
        ("t1_partition_counts", table_sql.T1_PARTITION_COUNTS),
    ],
)
def test_job_matches_sql(spark, base, name, sql):
    assert_same_rows(getattr(table_jobs, name)(spark, base), sql, base)


def test_catalog_inserts_follow_the_statements(spark, scratch):
    name = "t1_fixture"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    tables.create_partitioned_table(spark, name, "i INT, x INT, y STRING", ["x", "y"], scratch + "/t1")
    one = spark.createDataFrame([(1,)], "i int")
    two = spark.createDataFrame([(2,)], "i int")
    tables.overwrite_partition(one, name, {"x": 10, "y": "a"})
    tables.append_to_partition(two, name, {"x": 10, "y": "a"})
    tables.insert_dynamic(spark.createDataFrame([(20, "b", 1)], "x int, y string, i int"), name)
    tables.insert_dynamic(spark.createDataFrame([(2, 30, "c")], "i int, x int, y string"), name)
    rows = sorted(tuple(r) for r in spark.table(name).select("i", "x", "y").collect())
    assert rows == [(1, 10, "a"), (1, 20, "b"), (2, 10, "a"), (2, 30, "c")]
    tables.overwrite_partition(one, name, {"x": 10, "y": "a"})
    rows = sorted(tuple(r) for r in spark.table(name).select("i", "x", "y").collect())
    assert rows == [(1, 10, "a"), (1, 20, "b"), (2, 30, "c")]
    tables.overwrite_partition(spark.createDataFrame([], "i int"), name, {"x": 10, "y": "a"})
    assert spark.table(name).where("x = 10").count() == 0
    spark.sql(f"DROP TABLE {name}")


def test_replay_edge_cases(spark):
    # Made-up statement log: exact partition values, null y, an empty overwrite.
    log = spark.createDataFrame(
        [
            (1, "append_partition", 1, "b", [(1, None, None)], "2026-03-01 00:00:00"),
            (2, "overwrite_partition", 1, "b ", [(2, None, None)], "2026-03-01 00:00:01"),
            (3, "insert", None, None, [(3, 1, "b"), (4, 1, None)], "2026-03-01 00:00:02"),
            (4, "overwrite_partition", 1, "b", [], "2026-03-01 00:00:03"),
            (6, "append_partition", 1, "b", [(6, None, None)], "2026-03-01 00:00:03"),
            (5, "append_partition", 1, "b", [(5, None, None)], "2026-03-01 00:00:03"),
        ],
        "stmt_id long, kind string, part_x int, part_y string, value_rows array<struct<i:int,x:int,y:string>>, issued_at string",
    ).selectExpr("stmt_id", "kind", "part_x", "part_y", "value_rows", "cast(issued_at as timestamp_ntz) issued_at")
    got = sorted((tuple(r) for r in tables.replay_statements(log).collect()), key=str)
    assert got == sorted([(2, 1, "b "), (4, 1, None), (5, 1, "b"), (6, 1, "b")], key=str)


def test_replays_and_exports_stay_in_the_jvm(spark, base):
    from recordflow.plans import customer_jobs, run_jobs

    for df in (
        table_jobs.t1_partition_counts(spark, base),
        run_jobs.run_outcomes(spark, base),
        run_jobs.target_status(spark, base),
        customer_jobs.dedupe_remote_rows(spark, base),
    ):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan
