"""Shards of nearly equal size that keep every key whole."""

from __future__ import annotations

from collections.abc import Callable
from heapq import heapify, heapreplace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys with more than this share of an average shard are placed one by one.
HEAVY = 0.01
#: All other keys are dealt to this many cells a shard, more if a cell turns out larger than ``CELL`` of a shard.
CELLS, CELL = 200, 0.05


def _emptiest_first(items: list[tuple[int, int]], shards: int) -> dict[int, int]:
    """Place ``(size, name)`` items, the largest first, each on the shard that holds least."""
    loads = [(0, shard) for shard in range(shards)]
    heapify(loads)
    placed = {}
    for size, name in sorted(items, key=lambda item: (-item[0], item[1])):
        load, shard = loads[0]
        placed[name] = shard
        heapreplace(loads, (load + size, shard))
    return placed


def balanced_shards(sizes: DataFrame, key: str, size: str, shards: int) -> Callable[[DataFrame], DataFrame]:
    """A function that adds the column ``shard`` to a table with ``key``, so that shards hold nearly equal sums of ``size``.

    ``sizes`` has one row per distinct key.  The largest keys are placed one by one on the shard that
    holds least; the many small ones go there in groups formed by their hash.  No shard exceeds another
    by more than its smallest key and ``CELL`` of an average shard.  There are at most
    ``shards / HEAVY`` heavy keys and a bounded number of groups, whatever the input.
    """
    total = sizes.agg(F.sum(size)).first()[0] or 0
    heavy, cells = F.col(size) > HEAVY * total / shards, CELLS * shards
    while True:
        cell = F.pmod(F.xxhash64(key), F.lit(cells))
        light = sizes.where(~heavy).groupBy(cell.alias("cell")).agg(F.sum(size).alias("size")).collect()
        if all(r["size"] <= CELL * total / shards for r in light):
            break
        cells = 2 * cells + 1  # no small key fills a cell by itself, so ever smaller groups get there
    large = [r[0] for r in sizes.where(heavy).select(F.struct(key, size)).collect()]
    items = [(r[1], -1 - i) for i, r in enumerate(large)] + [(r["size"], r.cell) for r in light]
    placed = _emptiest_first(items, shards)
    spark, kind = sizes.sparkSession, sizes.schema[key].dataType.simpleString()
    own = spark.createDataFrame([(r[0], placed[-1 - i]) for i, r in enumerate(large)], f"own_key {kind}, own_shard int")
    groups = spark.createDataFrame([(r.cell, placed[r.cell]) for r in light], "cell_no bigint, cell_shard int")

    def with_shard(df: DataFrame) -> DataFrame:
        found = df.join(F.broadcast(own), F.col(key) == F.col("own_key"), "left")
        found = found.join(F.broadcast(groups), cell == F.col("cell_no"), "left")
        return found.select(*df.columns, F.coalesce("own_shard", "cell_shard").alias("shard"))

    return with_shard
