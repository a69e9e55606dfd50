"""Streams of log records whose effect depends on their order, not their arrival.

Insert statements and job attempts may arrive late and in any order, but take
effect in ``issued_at`` or ``finished_at`` order.

* Table t1 is maintained incrementally (:func:`maintain_t1`).  Its state holds, by hash
  bucket of the ``(x, y)`` partition, the surviving rows with the time of their
  statement, and each partition's last overwrite.  That is all a later or a late
  statement can need, so a micro-batch reads and rewrites the buckets it touches,
  however long the log has become.
* Job attempts and their records arrive as one event stream
  (:func:`maintain_targets`), so the two never race.  Its state holds all attempts, which are
  small, and by hash bucket of the target only the records that are in it.  A record that a
  later write removed never comes back, whatever arrives late.  Records wait in
  a bucket of their own until their attempt's final status arrives.
* What a micro-batch writes (``batch_id=<n>``) is overwritten if the
  batch is re-run, so a restart never doubles a statement or an attempt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators import runs, tables
from recordflow.session import checkpointed
from recordflow.streaming.common import bucket_versions, read_buckets, run_available, write_buckets

T1_STATEMENT_SCHEMA = (
    "stmt_id bigint, kind string, part_x int, part_y string, "
    "value_rows array<struct<i:int,x:int,y:string>>, issued_at timestamp_ntz"
)
JOB_RUN_SCHEMA = (
    "run_id bigint, attempt int, target string, save_mode string, status string, "
    "started_at timestamp_ntz, finished_at timestamp_ntz, mark_success boolean"
)
RUN_RECORD_SCHEMA = "run_id bigint, attempt int, part_key string, record_key string, payload string"

T1_BUCKETS = 64  # hash buckets of (x, y) partitions; a micro-batch rewrites only the buckets it touches


def _t1_bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("x", "y"), F.lit(buckets)).cast("int")


def _t1_log_rows(statements: DataFrame, buckets: int) -> DataFrame:
    """Element rows of the statements plus one marker row per overwrite, with their bucket."""
    rows = tables.statement_rows(statements).withColumn("marker", F.lit(False))
    markers = statements.where(F.col("kind") == tables.OVERWRITE).select(
        "stmt_id",
        "kind",
        "issued_at",
        F.lit(None).cast("int").alias("i"),
        F.col("part_x").alias("x"),
        F.col("part_y").alias("y"),
        F.lit(True).alias("marker"),
    )
    both = rows.unionByName(markers)
    return both.withColumn("bucket", _t1_bucket(buckets))


T1_STATE_SCHEMA = "stmt_id bigint, kind string, issued_at timestamp_ntz, i int, x int, y string, marker boolean"


def _surviving(rows: DataFrame) -> DataFrame:
    """The rows at or after their partition's last overwrite, and that overwrite's marker."""
    at = F.struct("issued_at", "stmt_id")
    last = (
        rows.where("marker")
        .groupBy(F.col("x").alias("_x"), F.col("y").alias("_y"))
        .agg(F.max(at).alias("_last"))
    )
    on = F.col("x").eqNullSafe(F.col("_x")) & F.col("y").eqNullSafe(F.col("_y"))
    kept = rows.join(last, on, "left").where(F.col("_last").isNull() | (at >= F.col("_last")))
    return kept.drop("_x", "_y", "_last")


def maintain_t1(statements: DataFrame, table: str, checkpoint: str, buckets: int = T1_BUCKETS) -> None:
    """Keep table t1 current: each micro-batch merges its statements into the buckets they touch."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = _t1_log_rows(batch, buckets).persist()
        touched = [r["bucket"] for r in rows.select("bucket").distinct().collect()]  # at most `buckets`
        versions = bucket_versions(spark, table, before=batch_id)
        state = read_buckets(spark, table, versions, T1_STATE_SCHEMA, touched)
        both = state.withColumn("bucket", _t1_bucket(buckets)).unionByName(rows)
        write_buckets(_surviving(both), table, batch_id, versions, touched)
        rows.unpersist()

    run_available(statements.writeStream.foreachBatch(apply), checkpoint)


def read_t1(spark: SparkSession, table: str) -> DataFrame:
    """The maintained table t1: ``i, x, y``."""
    state = read_buckets(spark, table, bucket_versions(spark, table), T1_STATE_SCHEMA)
    return state.where("not marker").select("i", "x", "y")


RUN_BUCKETS = 64  # hash buckets of targets (attempts) and of run ids (records)
_EVENT_COLUMNS = [
    ("run_id", "bigint"),
    ("attempt", "int"),
    ("target", "string"),
    ("save_mode", "string"),
    ("status", "string"),
    ("started_at", "timestamp_ntz"),
    ("finished_at", "timestamp_ntz"),
    ("mark_success", "boolean"),
    ("part_key", "string"),
    ("record_key", "string"),
    ("payload", "string"),
]


def run_events(attempts: DataFrame, records: DataFrame) -> DataFrame:
    """Attempts and records as one stream of events with a common schema."""

    def widen(df, event):
        cols = [
            (F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in _EVENT_COLUMNS
        ]
        return df.select(F.lit(event).alias("event"), *cols)

    return widen(attempts, "attempt").unionByName(widen(records, "record"))


def _bucket_of(col: str, buckets: int):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


ATTEMPT_COLUMNS = [c for c, _ in _EVENT_COLUMNS[:8]]
TARGET_STATE_SCHEMA = "run_id bigint, attempt int, target string, part_key string, record_key string, payload string"
WAITING = -1  # bucket of records whose attempt is not known yet


def _attempt_number(df: DataFrame) -> DataFrame:
    """Let the payload carry the attempt's number through the replay, which returns run numbers only."""
    return df.withColumn("payload", F.struct("payload", "attempt"))


def maintain_targets(events: DataFrame, table: str, checkpoint: str, buckets: int = RUN_BUCKETS) -> None:
    """Keep every target's records current; a micro-batch reads and rewrites only the target buckets it touches."""
    known, held = f"{table}/attempts", f"{table}/records"

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark, ids = batch.sparkSession, ["run_id", "attempt"]
        of_target = _bucket_of("target", buckets)
        versions, held_versions = (bucket_versions(spark, t, before=batch_id) for t in (known, held))
        new = batch.where("event = 'attempt'").select(*ATTEMPT_COLUMNS)
        attempts = read_buckets(spark, known, versions, JOB_RUN_SCHEMA).select(*ATTEMPT_COLUMNS).union(new)
        attempts = checkpointed(attempts.dropDuplicates(ids).withColumn("bucket", of_target))
        changed = [r.b for r in new.select(of_target.alias("b")).distinct().collect()]  # at most `buckets`
        write_buckets(attempts.where(F.col("bucket").isin(changed)), known, batch_id, versions, changed)

        arrived = batch.where("event = 'record'").select(*ids, "part_key", "record_key", "payload")
        waiting = read_buckets(spark, held, held_versions, TARGET_STATE_SCHEMA, [WAITING]).drop("target")
        placed = arrived.unionByName(waiting).join(attempts.select(*ids, "target", "bucket"), ids, "left")
        placed = checkpointed(placed.fillna(WAITING, ["bucket"]))
        touched = sorted({*changed, WAITING, *(r.bucket for r in placed.select("bucket").distinct().collect())})
        scoped = attempts.where(F.col("bucket").isin(touched)).drop("bucket")
        state = read_buckets(spark, held, held_versions, TARGET_STATE_SCHEMA, set(touched) - {WAITING})
        records = state.drop("target").unionByName(placed.where(F.col("bucket") != WAITING).drop("target", "bucket"))
        final = runs.final_records(scoped, _attempt_number(records)).select(
            "run_id", "payload.attempt", "target", "part_key", "record_key", "payload.payload", of_target.alias("bucket")
        )
        still_waiting = placed.where(F.col("bucket") == WAITING)
        write_buckets(final.unionByName(still_waiting), held, batch_id, held_versions, touched)

    run_available(events.writeStream.foreachBatch(apply), checkpoint)


def read_targets(spark: SparkSession, table: str) -> DataFrame:
    """The maintained target contents: ``target, part_key, record_key, payload, run_id``."""
    held = f"{table}/records"
    versions = {b: v for b, v in bucket_versions(spark, held).items() if b != WAITING}
    return read_buckets(spark, held, versions, TARGET_STATE_SCHEMA).select(*runs.RECORD_COLUMNS)
