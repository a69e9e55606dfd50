"""Sorted archives of key/value records, for looking up a few keys among very many.

The records are stored as SequenceFiles of text pairs in order of their keys,
with a small table of each file's first and last key beside them.  A lookup opens only the
files whose range holds a wanted key.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pyarrow as pa

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.session import checkpointed
from recordflow.tasks import ship_by_value

ship_by_value(__name__)

RANGES = "_ranges"


def write_archive(records: DataFrame, path: str, key: str, value: str, parts: int = 64) -> None:
    """Store text pairs in up to ``parts`` files below the new folder ``path``; repeated records stay.

    Keys are not null.  SequenceFiles know no null, so values are stored behind an equals sign and
    nulls as empty texts.  Records of one key may span several files, so a hot key is not one task's work.
    """
    spark = records.sparkSession
    pairs = records.select(
        F.col(key).alias("key"), F.coalesce(F.concat(F.lit("="), F.col(value)), F.lit("")).alias("value")
    )
    placed = pairs.repartitionByRange(parts, "key", "value").sortWithinPartitions("key", "value")
    placed = checkpointed(placed.withColumn("part", F.spark_partition_id()))
    if not placed.isEmpty():
        placed.select("key", "value").rdd.map(tuple).saveAsSequenceFile(f"{path}/records")
    ranges = placed.groupBy("part").agg(F.min("key").alias("first"), F.max("key").alias("last"))
    ranges.coalesce(1).write.json(f"{path}/{RANGES}")


def _parts_with(firsts: list[str], lasts: list[str], parts: list[int]):
    """Task function: the files that can hold any of the keys."""

    def run(batches):
        found = set()
        for batch in batches:
            for key in batch.column(0).to_pylist():
                found.update(parts[bisect_left(lasts, key) : bisect_right(firsts, key)])
        yield pa.RecordBatch.from_pydict({"part": pa.array(sorted(found), pa.int32())})

    return run


def files_with(spark: SparkSession, path: str, keys: DataFrame, key: str) -> list[str]:
    """The files of an archive whose ranges hold one of ``keys``."""
    ranges = spark.read.schema("part int, first string, last string").json(f"{path}/{RANGES}").orderBy("first", "part")
    rows = ranges.collect()  # one short row per file
    search = _parts_with([r.first for r in rows], [r["last"] for r in rows], [r.part for r in rows])
    wanted = keys.select(key).where(F.col(key).isNotNull()).mapInArrow(search, "part int").distinct()
    return [f"{path}/records/part-{r.part:05d}" for r in wanted.orderBy("part").collect()]


def look_up(spark: SparkSession, path: str, keys: DataFrame, key: str) -> DataFrame:
    """For each of the distinct ``keys``: ``n_found``, its records in the archive, and their ``payloads`` in byte order.

    Null payloads are counted but not listed; keys without records have 0 and an empty list.
    """
    wanted = keys.select(key).distinct()
    files = files_with(spark, path, wanted, key)
    schema = "found_key string, value string"
    pairs = spark.sparkContext.sequenceFile(",".join(files)).toDF(schema) if files else spark.createDataFrame([], schema)
    values = F.expr("case when value != '' then substring(value, 2) end")
    joined = wanted.join(pairs, F.col(key) == F.col("found_key"), "left")
    return joined.groupBy(key).agg(
        F.count("found_key").alias("n_found"), F.sort_array(F.collect_list(values)).alias("payloads")
    )
