"""Sharding, secondary sort and grouped reports.

The sort job routes every key to an output shard, orders each group by its
value and writes one report per shard.  Here rows are sorted in ranges, by as
many tasks as there are, and travel to their shard's task as lists of sorted values;
windows partitioned by ``(shard, key)`` reuse that placement and order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordflow.functions.shard import shard_of
from recordflow.session import checkpointed
from recordflow.tasks import ship_by_value

ship_by_value(__name__)

SEPARATOR = "-" * 48  # the line written before each group of the report


def count_rows(df: DataFrame) -> DataFrame:
    """``n_rows``: the number of records."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"))


def preview(df: DataFrame, n: int = 10, order_by=None) -> DataFrame:
    """At most ``n`` rows; ordered by ``order_by`` when given, so the result repeats."""
    if order_by is None:
        return df.limit(n)
    cols = [order_by] if isinstance(order_by, str) else list(order_by)
    return df.orderBy(*cols).limit(n)


def shard_by_key(df: DataFrame, key: str, n: int, name: str = "shard") -> DataFrame:
    """Add the output shard of ``key`` by the multiply-by-127 rule."""
    return df.withColumn(name, shard_of(F.col(key), n))


def secondary_sort(
    df: DataFrame, group_by: str, order_by: str, partitions: int | None = None, pos: str = "pos"
) -> DataFrame:
    """Make each group's rows adjacent inside one partition, ascending on ``order_by``.

    Adds ``pos``, the 1-based position of the row in its group.  Duplicates are
    kept.  The hash exchange on ``group_by`` is shared by the local sort and the
    numbering window.
    """
    placed = df.repartition(partitions, group_by) if partitions else df.repartition(group_by)
    ordered = placed.sortWithinPartitions(group_by, order_by)
    window = Window.partitionBy(group_by).orderBy(order_by)
    return ordered.withColumn(pos, F.row_number().over(window).cast("bigint"))


def sorted_groups(df: DataFrame, group_by: str, value: str, name: str | None = None) -> DataFrame:
    """One row per group with all its values ascending, duplicates kept.

    Values are first counted per ``(group, value)`` with map-side combining, so
    a hot group ships one row per distinct value instead of one per record; the
    list is expanded from the sorted counts at the end.
    """
    counted = df.groupBy(group_by, value).agg(F.count(F.lit(1)).alias("_n"))
    return groups_from_counts(counted, group_by, value, "_n", name)


def groups_from_counts(counted: DataFrame, group_by: str, value: str, count: str, name: str | None = None) -> DataFrame:
    """Sorted value lists from ``(group, value, count)`` rows, each value repeated ``count`` times."""
    name = name or f"{value}s"
    runs = counted.groupBy(group_by).agg(
        F.sort_array(F.collect_list(F.struct(F.col(value), F.col(count).alias("_c")))).alias("_runs")
    )
    expanded = F.flatten(F.transform("_runs", lambda r: F.array_repeat(r[value], r["_c"].cast("int"))))
    return runs.select(group_by, expanded.alias(name))


def group_sizes(df: DataFrame, group_by: str, value: str) -> DataFrame:
    """Per group: pair count, smallest and largest value, share of all rows.

    The per-group sizes are checkpointed, so the total behind every share is
    summed from them rather than by a second pass over the input.
    """
    sizes = df.groupBy(group_by).agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.min(value).alias("min_second"),
        F.max(value).alias("max_second"),
    )
    sizes = checkpointed(sizes)
    total = sizes.agg(F.sum("n_pairs")).scalar()
    return sizes.withColumn("share", F.col("n_pairs") / total)


def shard_counts(df: DataFrame, key: str, n: int) -> DataFrame:
    """Per distinct key: its shard among ``n`` and its number of rows."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("n_pairs"))
        .select(key, shard_of(F.col(key), n).alias("shard"), "n_pairs")
    )


def shard_load(df: DataFrame, key: str, n: int) -> DataFrame:
    """Per shard 0..n-1, empty ones included: keys, pairs, report lines, largest key."""
    per_key = shard_counts(df, key, n)
    loads = per_key.groupBy("shard").agg(
        F.count(F.lit(1)).alias("n_keys"),
        F.sum("n_pairs").alias("n_pairs"),
        F.max_by(F.col(key), F.struct(F.col("n_pairs"), -F.col(key).cast("bigint"))).alias("largest_key"),
    )
    shards = df.sparkSession.range(n).select(F.col("id").cast("int").alias("shard"))
    return (
        shards.join(F.broadcast(loads), "shard", "left")
        .select(
            "shard",
            F.coalesce("n_keys", F.lit(0)).cast("bigint").alias("n_keys"),
            F.coalesce("n_pairs", F.lit(0)).cast("bigint").alias("n_pairs"),
            (F.coalesce("n_keys", F.lit(0)) + F.coalesce("n_pairs", F.lit(0))).cast("bigint").alias("n_lines"),
            F.col("largest_key").cast("int").alias("largest_key"),
        )
    )


def _packed(key: str):
    """Task function: sorted rows with the values of neighbouring rows of one key in a list."""

    def run(batches):
        for batch in batches:
            if len(batch):
                ends = pc.run_end_encode(batch.column(key)).run_ends.to_numpy()
                starts = np.concatenate([[0], ends])
                lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), batch.column(2))
                firsts = batch.select([0, 1]).take(pa.array(starts[:-1]))
                yield pa.RecordBatch.from_arrays([*firsts.columns, lists], names=["shard", key, "_values"])

    return run


def grouped_report(
    df: DataFrame, key: str, value: str, shards: int = 1, separator: str = SEPARATOR, shard: str | None = None
) -> DataFrame:
    """The sort job's report lines: ``[shard, key, line_no, line]``.

    Before each group comes the separator (``line_no`` 0, no tab), then one
    ``key<TAB>value`` line per value in ascending order (``line_no`` 1..k).
    Partition ``i`` of the result holds exactly shard ``i``, in report order,
    so writing it as text gives one report file per shard.  Keys are placed by the
    multiply-by-127 rule, or by the column ``shard`` names.

    Pairs are sorted in ranges by many tasks.  A shard's own task only puts short lists of sorted values in order.
    """
    pairs = df.select((F.col(shard) if shard else shard_of(F.col(key), shards)).alias("shard"), key, value)
    ranged = pairs.repartitionByRange("shard", key, value).sortWithinPartitions("shard", key, value)
    kinds = [pairs.schema[name].dataType.simpleString() for name in ("shard", key, value)]
    lists = ranged.mapInArrow(_packed(key), f"shard {kinds[0]}, `{key}` {kinds[1]}, _values array<{kinds[2]}>")
    order = ["_first", "_last"]
    ends = lists.withColumns({"_first": F.get("_values", F.lit(0)), "_last": F.element_at("_values", -1)})
    placed = ends.repartitionById(shards, "shard").sortWithinPartitions("shard", key, *order)
    earlier = Window.partitionBy("shard", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    before = placed.withColumn("_before", F.sum(F.size("_values")).over(earlier))
    is_first = F.col("_before").isNull()
    line = F.concat(F.col(key).cast("string"), F.lit("\t"), F.col("_value").cast("string"))
    entries = F.when(is_first, F.concat(F.array(F.lit(None).cast(kinds[2])), "_values")).otherwise(F.col("_values"))
    numbered = before.select("shard", key, F.coalesce(F.col("_before") + 1, F.lit(0)).alias("_start"), F.posexplode(entries).alias("_at", "_value"))
    line_no = F.col("_start") + F.col("_at")
    return numbered.select("shard", key, line_no.alias("line_no"), F.when(line_no == 0, F.lit(separator)).otherwise(line).alias("line"))


def report_shard_sizes(df: DataFrame, key: str, value: str, shards: int) -> DataFrame:
    """Per shard 0..n-1: groups, report lines and UTF-8 bytes (LF included) the report file would hold.

    Computed from per-key counts and byte totals with map-side combining, so
    no report line is built; empty shards are listed with zeros.
    """
    text_bytes = F.octet_length(F.col(key).cast("string")) + F.lit(1) + F.octet_length(F.col(value).cast("string")) + F.lit(1)
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), F.sum(text_bytes).alias("_b"))
    per_shard = (
        per_key.withColumn("shard", shard_of(F.col(key), shards))
        .groupBy("shard")
        .agg(
            F.count(F.lit(1)).alias("n_groups"),
            (F.sum("_n") + F.count(F.lit(1))).alias("n_lines"),
            (F.sum("_b") + F.count(F.lit(1)) * F.lit(len(SEPARATOR) + 1)).alias("n_bytes"),
        )
    )
    all_shards = df.sparkSession.range(shards).select(F.col("id").cast("int").alias("shard"))
    return all_shards.join(F.broadcast(per_shard), "shard", "left").select(
        "shard",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_groups", "n_lines", "n_bytes")],
    )


def key_profile(df: DataFrame, key: str, value: str) -> DataFrame:
    """Per key: values, distinct values and source files, with the key's share of all pairs."""
    per_key = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_values"),
        F.count_distinct(value).alias("n_distinct_values"),
        F.count_distinct("path").alias("n_files"),
    )
    per_key = checkpointed(per_key)
    total = per_key.agg(F.sum("n_values")).scalar()
    return per_key.withColumn("share", F.col("n_values") / total)
