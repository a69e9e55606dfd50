"""Streaming jobs: a stop after part of the input and a restart give the batch result."""

from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from recordflow.plans import landing_jobs, pair_jobs, run_jobs, stream_jobs, table_jobs
from recordflow.streaming import common
from tests.conftest import data_dir


def _rows(df):
    out = []
    for r in df.collect():
        out.append(tuple(tuple(v) if isinstance(v, list) else v for v in r))
    return Counter(out)


def _split_source(spark, src_base, dst_base, names, part):
    """Copy the first or second half of each table into a folder of parquet files."""
    for name in names:
        df = spark.read.parquet(f"{src_base}/{name}.parquet")
        h = F.abs(F.xxhash64(*[F.col(c) for c in df.columns if c != "content"])) % 2
        df.where(h == part).write.mode("append").parquet(f"{dst_base}/{name}.parquet")


CASES = [
    ("stream_validate_pair_lines", ["pair_lines"], pair_jobs.quarantine_pair_lines),
    ("stream_sorted_groups", ["pair_lines"], pair_jobs.sorted_groups),
    ("stream_landing_lines", ["landing_files"], landing_jobs.read_lines_with_offsets),
    ("stream_t1_statements", ["t1_statements"], table_jobs.replay_t1_statements),
    ("stream_publish_runs", ["job_runs", "run_records"], run_jobs.replay_output_runs),
]


@pytest.mark.parametrize("name,tables,batch", CASES, ids=[c[0] for c in CASES])
def test_restart_gives_batch_result(spark, scratch, name, tables, batch):
    src = data_dir("sf0.001")
    base, out = f"{scratch}/in", f"{scratch}/out"
    job = getattr(stream_jobs, name)
    _split_source(spark, src, base, tables, 0)
    job(spark, base, out)
    _split_source(spark, src, base, tables, 1)
    got = job(spark, base, out)
    assert _rows(got) == _rows(batch(spark, src))
    again = job(spark, base, out)
    assert _rows(again) == _rows(got)


def test_pair_counts_after_restart(spark, scratch):
    src = data_dir("sf0.001")
    base, out = f"{scratch}/in", f"{scratch}/out"
    _split_source(spark, src, base, ["pair_lines"], 1)
    stream_jobs.stream_pair_counts(spark, base, out)
    _split_source(spark, src, base, ["pair_lines"], 0)
    got = stream_jobs.stream_pair_counts(spark, base, out)
    valid = pair_jobs.valid_pairs(spark, src)
    landed = spark.read.parquet(f"{src}/pair_lines.parquet").select("src_file", "byte_offset", "landed_at")
    want = (
        valid.join(landed.dropDuplicates(["src_file", "byte_offset"]), ["src_file", "byte_offset"])
        .groupBy("first_key")
        .agg(F.count(F.lit(1)).alias("n_pairs"), F.max("landed_at").alias("last_landed_at"))
    )
    assert _rows(got) == _rows(want)


def test_snapshots_bound_the_read_and_keep_the_state(spark, scratch):
    from recordflow.streaming import pairs as pair_stream
    from recordflow.streaming.common import snapshot_upserts

    src = data_dir("sf0.001")
    base, out = f"{scratch}/in", f"{scratch}/out"
    _split_source(spark, src, base, ["pair_lines"], 0)
    stream_jobs.stream_sorted_groups(spark, base, out)
    counts = f"{out}/counts"
    first = snapshot_upserts(spark, counts, pair_stream.GROUP_COUNT_KEYS, pair_stream.GROUP_COUNT_VALUES)
    assert first is not None
    _split_source(spark, src, base, ["pair_lines"], 1)
    got = stream_jobs.stream_sorted_groups(spark, base, out)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "batch_id" in plan and "_snapshot" in plan
    assert _rows(got) == _rows(pair_jobs.sorted_groups(spark, src))
    assert snapshot_upserts(spark, counts, pair_stream.GROUP_COUNT_KEYS, pair_stream.GROUP_COUNT_VALUES) > first
    assert _rows(pair_stream.read_sorted_groups(spark, counts)) == _rows(got)


def test_upsert_streams_take_snapshots_and_pass_over_broken_ones(spark, scratch):
    from recordflow.streaming.common import read_upserts, upsert_writer

    out = f"{scratch}/upserts"
    write = upsert_writer(out, ["k"], ["n"], snapshot_every=3)
    for batch in range(7):
        write(spark.createDataFrame([(batch % 4, batch), (9, batch)], "k long, n long"), batch)
    taken = sorted(p.name.split("-")[0] for p in Path(out, "_snapshot").glob("upto=*"))
    assert taken == ["upto=2", "upto=5"]
    Path(out, "_snapshot", "upto=6-stopped").mkdir()  # as a job that was stopped while writing leaves it
    assert sorted(map(tuple, read_upserts(spark, out, ["k"], ["n"]).collect())) == [(0, 4), (1, 5), (2, 6), (3, 3), (9, 6)]


def test_t1_stream_late_and_empty_overwrites(spark, scratch):
    from recordflow.streaming import logs

    schema = logs.T1_STATEMENT_SCHEMA
    # Made-up statement log, delivered in two files; the second holds an older overwrite
    # of (1, 'a') and an empty overwrite of (2, 'b').
    first = [
        (1, "append_partition", 1, "a", [(10, None, None)], "2026-03-01 00:00:02"),
        (2, "insert", None, None, [(20, 2, "b"), (21, 3, None)], "2026-03-01 00:00:03"),
    ]
    second = [
        (3, "overwrite_partition", 1, "a", [(30, None, None)], "2026-03-01 00:00:01"),
        (4, "overwrite_partition", 2, "b", [], "2026-03-01 00:00:04"),
    ]

    def frame(rows):
        df = spark.createDataFrame(
            rows,
            "stmt_id long, kind string, part_x int, part_y string, "
            "value_rows array<struct<i:int,x:int,y:string>>, issued_at string",
        )
        return df.withColumn("issued_at", F.col("issued_at").cast("timestamp_ntz"))

    src, out = f"{scratch}/in/t1_statements.parquet", f"{scratch}/out"
    frame(first).coalesce(1).write.parquet(src)
    stream_jobs.stream_t1_statements(spark, f"{scratch}/in", out)
    frame(second).coalesce(1).write.mode("append").parquet(src)
    got = stream_jobs.stream_t1_statements(spark, f"{scratch}/in", out)
    # In issued order: overwrite (1, 'a') with 30, append 10, insert 20 and 21, empty (2, 'b').
    assert _rows(got) == Counter([(30, 1, "a"), (10, 1, "a"), (21, 3, None)])
    batch = spark.read.schema(schema).parquet(src)
    from recordflow.operators.tables import replay_statements

    assert _rows(replay_statements(batch)) == _rows(got)


def test_t1_stream_reads_its_state_and_not_its_history(spark, scratch, monkeypatch):
    from recordflow.operators.tables import replay_statements
    from recordflow.streaming import logs

    read = []

    def counting(spark, table, versions, *rest):
        state = common.read_buckets(spark, table, versions, *rest)
        read.append(len(state.inputFiles()))
        return state

    monkeypatch.setattr(logs, "read_buckets", counting)
    # Made-up statements: one partition is overwritten again and again, late ones among them.
    src, schema = f"{scratch}/in", logs.T1_STATEMENT_SCHEMA
    order = [3, 1, 7, 5, 2, 9, 4, 8, 6]
    for n, minute in enumerate(order):
        kind = "append_partition" if minute % 3 else "overwrite_partition"
        row = (n, kind, 1, "a", [(minute, None, None)], datetime(2026, 3, 1, 0, minute))
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(src)
        logs.maintain_t1(common.read_stream(spark, src, schema), f"{scratch}/t1", f"{scratch}/_checkpoint")
    assert max(read) <= 2
    monkeypatch.undo()
    assert _rows(logs.read_t1(spark, f"{scratch}/t1")) == _rows(replay_statements(spark.read.parquet(src)))


def test_a_repeated_batch_starts_from_the_state_before_it(spark, scratch):
    def write(batch_id, rows, touched):
        versions = common.bucket_versions(spark, scratch, before=batch_id)
        old = common.read_buckets(spark, scratch, versions, "v int, bucket int", touched)
        new = spark.createDataFrame(rows, "v int, bucket int")
        kept = old.select("v").withColumn("bucket", F.lit(touched[0])).union(new)
        common.write_buckets(kept, scratch, batch_id, versions, touched)

    write(0, [(1, 5)], [5])
    write(1, [(2, 5)], [5])
    write(1, [(2, 5)], [5])  # as after a failure
    write(2, [(3, 6)], [6])
    versions = common.bucket_versions(spark, scratch)
    assert versions == {5: 1, 6: 2}
    assert sorted(r.v for r in common.read_buckets(spark, scratch, versions, "v int").collect()) == [1, 2, 3]


def test_targets_stay_right_in_any_order_of_arrival(spark, scratch):
    from recordflow.operators import runs
    from recordflow.streaming import logs

    # Made-up attempts of one target, with records that arrive before or after their attempt.
    modes = ["error", "append", "publish", "overwrite", "append", "publish", "ignore", "append"]
    attempts = [
        (n, 1, "t", mode, "failed" if n == 4 else "succeeded", datetime(2026, 3, 1), datetime(2026, 3, 1, n), None)
        for n, mode in enumerate(modes)
    ]
    records = [(n, 1, part, f"k{n}", None if n == 5 else "v") for n in range(len(modes)) for part in ("p", None, "")[: 1 + n % 3]]
    runs_df = spark.createDataFrame(attempts, logs.JOB_RUN_SCHEMA)
    records_df = spark.createDataFrame(records, logs.RUN_RECORD_SCHEMA)
    events = logs.run_events(runs_df, records_df)
    src, out = f"{scratch}/in", f"{scratch}/targets"
    for part in range(4):
        events.where(F.pmod(F.xxhash64("event", "run_id", "part_key"), F.lit(4)) == part).coalesce(1).write.mode("append").parquet(src)
        logs.maintain_targets(common.read_stream(spark, src, events.schema), out, f"{scratch}/_checkpoint")
        seen = spark.read.parquet(src)
        seen_runs, seen_records = (seen.where(f"event = '{e}'") for e in ("attempt", "record"))
        want = runs.final_records(seen_runs.select(*runs_df.columns), seen_records.select(*records_df.columns))
        assert _rows(logs.read_targets(spark, out)) == _rows(want)
