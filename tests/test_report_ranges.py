"""Reports are sorted in ranges, so that no task sorts a whole shard."""

from recordflow.operators import ordering


def test_keys_that_span_ranges_and_lists_give_one_group(spark):
    names = ["spark.sql.execution.arrow.maxRecordsPerBatch", "spark.sql.adaptive.coalescePartitions.enabled"]
    before = {n: spark.conf.get(n) for n in names}
    rows = [(7, i % 40 - 20 if i % 3 else 5) for i in range(3000)] + [(i % 90 - 45, i) for i in range(900)]
    try:
        spark.conf.set(names[0], "64")
        spark.conf.set(names[1], "false")
        report = ordering.grouped_report(spark.createDataFrame(rows, "k int, v int").repartition(4), "k", "v", 2)
        parts = report.rdd.glom().collect()
        plan = report._jdf.queryExecution().executedPlan().toString()
    finally:
        for n, value in before.items():
            spark.conf.set(n, value)
    want = {}
    for k, v in sorted(rows):
        want.setdefault(k, [ordering.SEPARATOR]).append(f"{k}\t{v}")
    got = [(r.k, r.line_no, r.line) for part in parts for r in part]
    assert sorted(got) == [(k, no, line) for k, lines in want.items() for no, line in enumerate(lines)]
    for i, part in enumerate(parts):
        assert {r.shard for r in part} == {i} and [(r.k, r.line_no) for r in part] == sorted((r.k, r.line_no) for r in part)
    assert "rangepartitioning(shard" in plan
