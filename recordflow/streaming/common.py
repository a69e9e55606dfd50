"""Running streams to completion and reading what they produced.

Streams use Spark's checkpointing for progress: a restarted query with the
same checkpoint folder resumes after the last committed micro-batch.  Sinks
are either Spark's exactly-once file sink or ``foreachBatch`` writers that
put each micro-batch into its own ``batch_id=<n>`` folder with overwrite, so
re-running a batch after a failure replaces its output instead of adding to it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators.sinks import spread_by_partition
from recordflow.session import list_names, path_exists


def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A parquet file stream over ``path`` (a folder or a file pattern)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_available(writer, checkpoint: str) -> None:
    """Process everything available now, then stop; failures are raised."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def batch_writer(path: str, partition_by=()):
    """A ``foreachBatch`` function writing each micro-batch to ``<path>/batch_id=<n>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        target = f"{path}/batch_id={batch_id}"
        writer = batch.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)

    return write


def latest_by_key(updates: DataFrame, keys, value_cols) -> DataFrame:
    """For per-batch upserts: each key's values from the latest batch that wrote it."""
    latest = updates.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


SNAPSHOTS = "_snapshot"
#: Micro-batches between two snapshots that a stream takes of its own state.
SNAPSHOT_EVERY = 20


def _latest_snapshot(spark: SparkSession, path: str) -> tuple[int, str] | None:
    """Last batch and folder of the newest complete snapshot."""
    root = f"{path}/{SNAPSHOTS}"
    marks = [(int(n.split("=")[1].split("-")[0]), f"{root}/{n}") for n in list_names(spark, root) if n.startswith("upto=")]
    return next((m for m in sorted(marks, reverse=True) if path_exists(spark, f"{m[1]}/_SUCCESS")), None)


def upsert_writer(path: str, keys, value_cols, snapshot_every: int = SNAPSHOT_EVERY):
    """Like :func:`batch_writer` for upserts, with a snapshot of the state every ``snapshot_every`` batches."""
    write_batch = batch_writer(path)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id)
        covered, _ = _latest_snapshot(batch.sparkSession, path) or (-1, None)
        if batch_id - covered >= snapshot_every:
            snapshot_upserts(batch.sparkSession, path, keys, value_cols)

    return write


def read_upserts(spark: SparkSession, path: str, keys, value_cols, upto_batch: int | None = None) -> DataFrame:
    """Current state of a per-batch upsert log: the newest snapshot plus the batches after it.

    Batch folders already covered by the snapshot are pruned by ``batch_id``
    before any file is read.  ``upto_batch`` limits the state to batches up to
    that id.
    """
    upto, folder = _latest_snapshot(spark, path) or (None, None)
    updates = spark.read.parquet(path)
    if upto_batch is not None:
        updates = updates.where(F.col("batch_id") <= upto_batch)
    if upto is None or (upto_batch is not None and upto > upto_batch):
        return latest_by_key(updates, keys, value_cols)
    snapshot = spark.read.parquet(folder).withColumn("batch_id", F.lit(upto))
    later = updates.where(F.col("batch_id") > upto).select(*keys, *value_cols, "batch_id")
    combined = snapshot.select(*keys, *value_cols, "batch_id").unionByName(later)
    return latest_by_key(combined, keys, value_cols)


def snapshot_upserts(spark: SparkSession, path: str, keys, value_cols) -> int | None:
    """Write the state as of the newest batch below ``_snapshot``; returns that batch id.

    Later reads start from the snapshot, so their cost follows the state size
    and the batches since, not the whole history.  Older folders are left in
    place; nothing is deleted.  A snapshot that was not completed is never read.
    """
    newest = spark.read.parquet(path).select(F.max("batch_id")).first()[0]
    if newest is None or newest == (_latest_snapshot(spark, path) or [None])[0]:
        return newest
    state = read_upserts(spark, path, keys, value_cols, upto_batch=newest)
    state.write.mode("error").parquet(f"{path}/{SNAPSHOTS}/upto={newest}-{uuid.uuid4().hex}")
    return newest


STATE, VERSIONS = "state", "versions"


def bucket_versions(spark: SparkSession, path: str, before: int | None = None) -> dict[int, int]:
    """For each bucket of a maintained table that holds rows, the micro-batch that last wrote it.

    ``before`` gives the state that this micro-batch has to start from, also
    when it is repeated after a failure.
    """
    root = f"{path}/{VERSIONS}"
    done = [int(n.split("=")[1]) for n in list_names(spark, root) if n.startswith("batch_id=")]
    done = [n for n in done if before is None or n < before]
    while done:
        newest = f"{root}/batch_id={done.pop(done.index(max(done)))}"
        if path_exists(spark, f"{newest}/_SUCCESS"):
            rows = spark.read.schema("bucket int, version bigint").json(newest).collect()  # one row per bucket
            return {r.bucket: r.version for r in rows}
    return {}


def read_buckets(spark: SparkSession, path: str, versions: dict[int, int], schema: str, buckets=None) -> DataFrame:
    """The rows of a maintained table, of all its buckets or of ``buckets``; nothing else is listed or read."""
    chosen = [b for b in versions if buckets is None or b in buckets]
    folders = [f"{path}/{STATE}/batch_id={versions[b]}/bucket={b}" for b in sorted(chosen)]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)


def write_buckets(rows: DataFrame, path: str, batch_id: int, versions: dict[int, int], touched: list[int]) -> None:
    """Store the new content of the ``touched`` buckets (column ``bucket``), and then which version of each is current."""
    spark, folder = rows.sparkSession, f"{path}/{STATE}/batch_id={batch_id}"
    spread_by_partition(rows, "bucket").write.mode("overwrite").partitionBy("bucket").parquet(folder)
    written = {int(n.split("=")[1]): batch_id for n in list_names(spark, folder) if n.startswith("bucket=")}
    current = {b: v for b, v in versions.items() if b not in touched} | written
    listed = spark.createDataFrame(list(current.items()), "bucket int, version bigint")
    listed.coalesce(1).write.mode("overwrite").json(f"{path}/{VERSIONS}/batch_id={batch_id}")
