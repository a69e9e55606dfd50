"""Connected components of a large graph, by repeatedly hanging nodes onto smaller neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.session import checkpointed


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked to over any path, for every node in ``links``.

    ``links`` has two columns of the same orderable type; direction, repeated
    links and links of a node to itself do not matter.  Each round joins the
    links with one minimum per node and keeps at most as many links as before,
    whatever the shape of the components; the number of rounds grows with the
    logarithm of the longest path.  Rounds end in a reliable checkpoint.
    """
    a, b = links.columns
    pairs = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    state, pairs = None, checkpointed(pairs)
    while True:
        # Larger neighbours of a node move to the smallest in its neighbourhood ...
        both = pairs.union(pairs.select("b", "a"))
        low = _smallest_neighbour(both).withColumn("low", F.least("a", "low"))
        moved = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        # ... then each node and its smaller neighbours hang onto the smallest of those.
        low = _smallest_neighbour(moved)
        hung = moved.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        pairs = checkpointed(hung.union(low.select("a", F.col("low").alias("b"))).distinct())
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
