"""Replaying job attempts against their output targets.

A target receives, in ``finished_at`` order (null last, ties by run id), the
writes of attempts that succeeded.  Save modes act as follows: append adds the
attempt's records; overwrite replaces all; error and ignore write only while
the target is absent; publish replaces just the partitions (``part_key``
values, null being one) it has records for.  Other modes change nothing.

Rather than simulating writes one at a time, the replay is declarative:

1. number each target's eligible attempts in order (a window over attempts,
   which are metadata rows, never over records);
2. an attempt is *applied* when it is the target's first eligible one or its
   mode is append, overwrite or publish;
3. a record of applied attempt ``s`` survives when no applied overwrite comes
   after ``s`` and no applied publish after ``s`` wrote the record's partition.

Records only ever meet two small per-attempt and per-partition tables, so the
large side is never shuffled by target and a busy target does not form a hot
partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.session import checkpointed

APPEND, OVERWRITE, ERROR, IGNORE, PUBLISH = "append", "overwrite", "error", "ignore", "publish"
ALL_MODES = (APPEND, OVERWRITE, ERROR, IGNORE, PUBLISH)
SAVE_MODES = (APPEND, OVERWRITE, ERROR, IGNORE)
RECORD_COLUMNS = ["target", "part_key", "record_key", "payload", "run_id"]


def attempts(job_runs: DataFrame) -> DataFrame:
    """One row per ``(run_id, attempt)`` with ``mode`` = trimmed, lower-cased save mode."""
    return job_runs.dropDuplicates(["run_id", "attempt"]).withColumn("mode", F.lower(F.trim("save_mode")))


def ordered_attempts(job_runs: DataFrame, modes=ALL_MODES) -> DataFrame:
    """Succeeded attempts in an accepted mode, with their place ``seq`` per target and ``applied``."""
    eligible = attempts(job_runs).where((F.col("status") == "succeeded") & F.col("mode").isin(*modes))
    order = Window.partitionBy("target").orderBy(F.col("finished_at").asc_nulls_last(), F.col("run_id"))
    seq = F.row_number().over(order)
    return eligible.withColumn("seq", seq).withColumn(
        "applied", (F.col("seq") == 1) | F.col("mode").isin(APPEND, OVERWRITE, PUBLISH)
    )


def _held(applied: DataFrame, run_records: DataFrame, states: dict[str, Column]) -> DataFrame:
    """Records of ``applied`` attempts, with a flag per state: is the record in its target then?

    ``states`` names conditions on attempts.  In a state only the attempts that
    meet its condition have been applied.
    """
    columns = ["run_id", "attempt", "target", "mode", "seq"]
    chosen = applied.select(*columns, *(c.alias(f"_in_{s}") for s, c in states.items()))

    def latest(name: str) -> list[Column]:
        return [F.max(F.when(F.col(f"_in_{s}"), F.col("seq"))).alias(f"{name}_{s}") for s in states]

    resets = chosen.where(F.col("mode") == OVERWRITE).groupBy("target").agg(*latest("_reset"))
    recs = run_records.join(chosen, ["run_id", "attempt"])
    published = (
        recs.where(F.col("mode") == PUBLISH)
        .groupBy(F.col("target").alias("_t"), F.col("part_key").alias("_p"))
        .agg(*latest("_pub"))
    )
    on = (F.col("target") == F.col("_t")) & F.col("part_key").eqNullSafe(F.col("_p"))
    flags = {s: F.col(f"_in_{s}") & (F.col("seq") >= F.greatest(F.lit(0), f"_reset_{s}", f"_pub_{s}")) for s in states}
    joined = recs.join(resets, "target", "left").join(published, on, "left")
    return joined.select(*RECORD_COLUMNS, *(c.alias(s) for s, c in flags.items()))


def final_records(job_runs: DataFrame, run_records: DataFrame, modes=ALL_MODES) -> DataFrame:
    """The records each target holds after all attempts: ``target, part_key, record_key, payload, run_id``."""
    applied = ordered_attempts(job_runs, modes).where("applied")
    return _held(applied, run_records, {"held": F.lit(True)}).where("held").select(*RECORD_COLUMNS)


def without_last_write(job_runs: DataFrame) -> DataFrame:
    """Every target's applied attempts but its last one."""
    applied = ordered_attempts(job_runs).where("applied")
    newest = F.max("seq").over(Window.partitionBy("target"))
    return applied.withColumn("_newest", newest).where("seq < _newest").drop("_newest")


def records_before_last_write(job_runs: DataFrame, run_records: DataFrame) -> DataFrame:
    """The records each target held just before its last applied attempt; none if that was its only one."""
    held = _held(without_last_write(job_runs), run_records, {"held": F.lit(True)})
    return held.where("held").select(*RECORD_COLUMNS)


def changes_since(job_runs: DataFrame, run_records: DataFrame, since: str) -> DataFrame:
    """Records whose number of copies in their target differs between time ``since`` and now.

    Attempts that finished before ``since`` make up the old state.  ``n_old``
    and ``n_new`` count the copies; who wrote a record does not matter.
    """
    old = F.coalesce(F.col("finished_at") < F.lit(since).cast("timestamp_ntz"), F.lit(False))
    held = _held(ordered_attempts(job_runs).where("applied"), run_records, {"old": old, "new": F.lit(True)})
    copies = held.where("old or new").groupBy("target", "part_key", "record_key", "payload").agg(
        F.count_if("old").alias("n_old"), F.count_if("new").alias("n_new")
    )
    return copies.where("n_old <> n_new")


def run_outcomes(job_runs: DataFrame, run_records: DataFrame) -> DataFrame:
    """Per run: attempts, the final attempt and what its write did, and its record count."""
    att = attempts(job_runs)
    per_run = att.groupBy("run_id").agg(
        F.count_distinct("attempt").cast("int").alias("n_attempts"), F.max("attempt").alias("final_attempt")
    )
    final = att.join(per_run, "run_id").where(F.col("attempt") == F.col("final_attempt"))
    order = ordered_attempts(job_runs).select("run_id", "attempt", "seq")
    counts = run_records.groupBy("run_id", "attempt").agg(F.count(F.lit(1)).alias("n_records"))
    joined = final.join(order, ["run_id", "attempt"], "left").join(counts, ["run_id", "attempt"], "left")
    outcome = (
        F.when(F.col("status") != "succeeded", "not_committed")
        .when(~F.coalesce(F.col("mode").isin(*ALL_MODES), F.lit(False)), "bad_mode")
        .when((F.col("mode") == ERROR) & (F.col("seq") > 1), "rejected_exists")
        .when((F.col("mode") == IGNORE) & (F.col("seq") > 1), "skipped_exists")
        .otherwise("applied")
    )
    return joined.select(
        "run_id",
        "n_attempts",
        F.col("final_attempt").cast("int").alias("final_attempt"),
        outcome.alias("outcome"),
        F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records"),
    )


def success_markers(applied: DataFrame) -> DataFrame:
    """Per target of the ``applied`` attempts: ``last_run_id`` and ``has_success_marker``.

    The marker is cleared by an overwrite and set by any applied attempt whose
    ``mark_success`` is not false; so it is present exactly when such an
    attempt comes at or after the last applied overwrite.
    """
    last_ow = applied.where(F.col("mode") == OVERWRITE).groupBy("target").agg(F.max("seq").alias("_ow"))
    return (
        applied.join(last_ow, "target", "left")
        .groupBy("target")
        .agg(
            F.max_by("run_id", "seq").alias("last_run_id"),
            F.max(
                (F.coalesce("_ow", F.lit(0)) <= F.col("seq")) & F.coalesce("mark_success", F.lit(True))
            ).alias("has_success_marker"),
        )
    )


def target_status(job_runs: DataFrame, run_records: DataFrame) -> DataFrame:
    """Per target: existence, final size and partitions, last writer, success marker."""
    marks = success_markers(ordered_attempts(job_runs).where("applied"))
    contents = (
        final_records(job_runs, run_records)
        .groupBy("target")
        .agg(F.count(F.lit(1)).alias("n_records"), F.count_distinct(F.struct("part_key")).alias("n_partitions"))
    )
    targets = attempts(job_runs).select("target").distinct()
    return targets.join(marks, "target", "left").join(contents, "target", "left").select(
        "target",
        F.col("last_run_id").isNotNull().alias("exists"),
        F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records"),
        F.coalesce("n_partitions", F.lit(0)).cast("bigint").alias("n_partitions"),
        "last_run_id",
        F.coalesce("has_success_marker", F.lit(False)).alias("has_success_marker"),
    )


def orphaned_staging_records(job_runs: DataFrame, run_records: DataFrame) -> DataFrame:
    """Per failed or killed attempt with records: its target, record count and partitions."""
    stopped = attempts(job_runs).where(F.col("status").isin("failed", "killed")).select("run_id", "attempt", "target")
    sizes = run_records.groupBy("run_id", "attempt").agg(
        F.count(F.lit(1)).alias("n_records"), F.count_distinct(F.struct("part_key")).alias("n_partitions")
    )
    return stopped.join(sizes, ["run_id", "attempt"]).select(
        "run_id", "attempt", "target", "n_records", "n_partitions"
    )


def wiped_runs(job_runs: DataFrame, run_records: DataFrame) -> DataFrame:
    """Committed attempts whose staged output other jobs on the target wiped while they ran.

    Jobs on a target share a staging folder.  An attempt clears it when it starts in mode append or
    overwrite, and when it ends in mode append, overwrite or publish.  Returns ``run_id``, ``attempt``,
    ``target``, ``n_wipes``, ``last_wiped_at`` and ``n_records``, the attempt's staged records.

    The wipes strictly between start and end are those before the end less those up to the
    start.  They are counted within each day of a target, and a small table adds the days before.
    """
    shared = attempts(job_runs).where(F.col("mode").isin("append", "overwrite", "publish"))
    ids = ["run_id", "attempt", "target"]

    def moments(when: str, kind: int, rows: DataFrame) -> DataFrame:
        # At the same instant, ends come before wipes and wipes before starts.
        return rows.where(F.col(when).isNotNull()).select(*ids, F.col(when).alias("at"), F.lit(kind).alias("kind"))

    committed = shared.where("status = 'succeeded' and finished_at is not null")
    points = reduce(
        DataFrame.union,
        [
            moments("finished_at", 0, committed),
            moments("started_at", 1, shared.where("mode != 'publish'")),
            moments("finished_at", 1, shared),
            moments("started_at", 2, committed),
        ],
    ).withColumn("day", F.to_date("at"))
    is_wipe = F.col("kind") == 1
    days = checkpointed(
        points.where(is_wipe).groupBy("target", "day").agg(F.count("*").alias("wipes"), F.max("at").alias("last"))
        .union(points.where(~is_wipe).select("target", "day", F.lit(0), F.lit(None).cast("timestamp_ntz")).distinct())
        .groupBy("target", "day").agg(F.sum("wipes").alias("wipes"), F.max("last").alias("last"))
    )
    earlier = Window.partitionBy("target").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select(
        "target", "day", F.coalesce(F.sum("wipes").over(earlier), F.lit(0)).alias("wipes"), F.max("last").over(earlier).alias("last")
    )
    so_far = Window.partitionBy("target", "day").orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, 0)
    wiped_at = F.when(is_wipe, F.col("at"))
    counted = points.withColumns({"count": F.count(wiped_at).over(so_far), "latest": F.max(wiped_at).over(so_far)})
    known = counted.where(~is_wipe).join(before, ["target", "day"])
    sign = F.when(F.col("kind") == 0, 1).otherwise(-1)
    found = known.groupBy(*ids).agg(
        F.sum(sign * (F.col("count") + F.col("wipes"))).alias("n_wipes"),
        F.max(F.when(F.col("kind") == 0, F.coalesce("latest", "last"))).alias("last_wiped_at"),
    )
    staged = run_records.groupBy("run_id", "attempt").agg(F.count("*").alias("n_records"))
    return found.where("n_wipes > 0").join(staged, ["run_id", "attempt"], "left").fillna(0, ["n_records"])
