"""Incremental maintenance of published sorted groups.

The first publication and every merge write one folder: ``base=<n>`` holds all
groups, ``changed=<n>`` only those that merge ``n`` changed.  Published files are never
rewritten; readers take the newest version of every group.  All folders are bucketed alike by
the groups' key, so a merge moves the new groups to the published ones and
never the other way, and after a few merges a new base gathers all versions in place.
"""

from __future__ import annotations

from functools import reduce
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.session import list_names

BASE, CHANGED = "base", "changed"
BUCKETS = 64
#: Stored beside each key and never null: versions are bucketed by it and meet on it.
ID = "group_id"
#: Merges after which a new base is written.
MOST_CHANGES = 4


def _table_name(folder: str) -> str:
    return f"groups_{sha256(folder.encode()).hexdigest()[:32]}"


def _with_id(groups: DataFrame, key: str) -> DataFrame:
    return groups.withColumn(ID, F.coalesce(F.concat(F.lit("="), F.col(key).cast("string")), F.lit("")))


def _write(groups: DataFrame, path: str, kind: str, number: int) -> None:
    folder = f"{path.rstrip('/')}/{kind}={number}"
    placed = groups.repartition(BUCKETS, ID).write.mode("error").bucketBy(BUCKETS, ID).sortBy(ID)
    placed.option("path", folder).format("parquet").saveAsTable(_table_name(folder))


def _version(spark: SparkSession, path: str, kind: str, number: int) -> DataFrame:
    """One stored version, as a table whose buckets Spark knows; registered anew in sessions that did not write it."""
    folder = f"{path.rstrip('/')}/{kind}={number}"
    name = _table_name(folder)
    if not spark.catalog.tableExists(name):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(folder).schema)
        buckets = f"CLUSTERED BY ({ID}) SORTED BY ({ID}) INTO {BUCKETS} BUCKETS"
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet {buckets} LOCATION '{folder}'")
    return spark.table(name)


def _numbers(spark: SparkSession, path: str) -> tuple[int, list[int]]:
    """The number of the newest complete base, and those of the complete merges after it."""
    found = {BASE: [], CHANGED: []}
    for name in list_names(spark, path):
        kind, _, number = name.partition("=")
        if kind in found and "_SUCCESS" in list_names(spark, f"{path}/{name}"):
            found[kind].append(int(number))
    base = max(found[BASE])
    return base, sorted(n for n in found[CHANGED] if n > base)


def _versions(spark: SparkSession, path: str) -> list[DataFrame]:
    """The stored versions that readers need, the newest first."""
    base, changes = _numbers(spark, path)
    return [_version(spark, path, CHANGED, n) for n in reversed(changes)] + [_version(spark, path, BASE, base)]


def publish_groups(groups: DataFrame, path: str, key: str) -> None:
    """First publication of the groups, every one marked as not updated."""
    _write(_with_id(groups.withColumn("updated_in_merge", F.lit(False)), key), path, BASE, 0)


def merged_groups(spark: SparkSession, path: str, new_groups: DataFrame, key: str, values: str) -> DataFrame:
    """The groups that ``new_groups`` changes, with their published values and the new ones."""
    found = _with_id(new_groups.select(key, F.col(values).alias("_new")), key)
    published = []
    for i, version in enumerate(_versions(spark, path)):
        old = version.select(F.col(ID).alias(f"_id{i}"), F.col(values).alias(f"_old{i}"))
        found = found.join(old, F.col(ID) == F.col(f"_id{i}"), "left")
        published.append(f"_old{i}")
    return found.select(
        key,
        F.sort_array(F.concat(F.coalesce(*published, F.array()), "_new")).alias(values),
        F.lit(True).alias("updated_in_merge"),
        ID,
    )


def _newest_groups(spark: SparkSession, path: str) -> DataFrame:
    versions = _versions(spark, path)

    def newest(i: int) -> DataFrame:
        return reduce(lambda df, newer: df.join(newer.select(ID), ID, "left_anti"), versions[:i], versions[i])

    return reduce(DataFrame.unionByName, map(newest, range(len(versions))))


def merge_groups(spark: SparkSession, path: str, new_groups: DataFrame, key: str, values: str) -> None:
    """Merge new values into the published groups, writing only the groups that change."""
    base, changes = _numbers(spark, path)
    number = max([base, *changes]) + 1
    _write(merged_groups(spark, path, new_groups, key, values), path, CHANGED, number)
    if len(changes) + 1 >= MOST_CHANGES:
        _write(_newest_groups(spark, path), path, BASE, number)


def read_groups(spark: SparkSession, path: str) -> DataFrame:
    """The published groups, each in its newest version, with their ``updated_in_merge`` flag."""
    return _newest_groups(spark, path).drop(ID)
