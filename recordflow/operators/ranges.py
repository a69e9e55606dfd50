"""Range shards of ordered pairs: boundaries and a global sort into shards.

Pairs ``(first, second)`` of INTs are packed into one order-preserving BIGINT
equal to ``first * 2^32 + (second + 2^31)``, so a range boundary is a single value.

Exact boundaries are found by radix selection instead of a full sort: four
passes each fix 16 bits of the boundary values by counting rows per digit with
map-side combining, and only one row per boundary reaches the driver.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TWO_31 = 2147483648
TWO_32 = 4294967296
DIGIT_BITS = 16


def pack(first: Column, second: Column) -> Column:
    """Order-preserving BIGINT of an INT pair, built with bit operations only.

    The high word is the first value; the low word is the second value in
    offset binary (sign bit flipped), which orders like the signed value.
    """
    low = second.cast("bigint").bitwiseAND(F.lit(TWO_32 - 1)).bitwiseXOR(F.lit(TWO_31))
    return F.shiftleft(first.cast("bigint"), 32).bitwiseOR(low)


def unpack(value: int) -> tuple[int, int]:
    """The INT pair of a packed BIGINT (inverse of :func:`pack`)."""
    return value >> 32, (value & (TWO_32 - 1)) - TWO_31


def select_ranks(keys: DataFrame, ranks_for, col: str = "k"):
    """``(total, {rank: (value, n_less, n_equal)})`` for the 0-based ranks ``ranks_for(total)``.

    ``keys`` holds one BIGINT column ``col``.  Each of four passes fixes the
    next 16 bits of every wanted value: rows are counted per digit among those
    that share the bits known so far, and Spark picks the digit that holds the
    rank.  One row per rank reaches the driver in each pass.
    """
    total = keys.count()
    ranks = sorted(set(ranks_for(total)))
    state = [(rank, 0, 0) for rank in ranks]  # rank, bits known so far, rows before them
    counts = {}
    for shift in range(64 - DIGIT_BITS, -1, -DIGIT_BITS):
        known = F.lit(0).cast("bigint") if shift + DIGIT_BITS == 64 else F.shiftright(col, shift + DIGIT_BITS)
        wanted = keys.sparkSession.createDataFrame(state, "rank bigint, known bigint, before bigint")
        digits = (
            keys.select(known.alias("known"), F.shiftright(col, shift).alias("digit"))
            .where(F.col("known").isin(sorted({k for _, k, _ in state})))
            .groupBy("known", "digit")
            .agg(F.count("*").alias("n"))
        )
        so_far = Window.partitionBy("known").orderBy("digit").rowsBetween(Window.unboundedPreceding, 0)
        placed = digits.withColumn("upto", F.sum("n").over(so_far)).join(F.broadcast(wanted), "known")
        hit = placed.where("rank >= before + upto - n and rank < before + upto")
        found = hit.select("rank", "digit", F.expr("before + upto - n").alias("before"), "n").collect()
        state = [(r.rank, r.digit, r.before) for r in found]
        counts = {r.rank: r.n for r in found}
    return total, {rank: (value, less, counts[rank]) for rank, value, less in state}


def _keys(pairs: DataFrame, first: str, second: str) -> DataFrame:
    return pairs.select(pack(F.col(first), F.col(second)).alias("k"))


def exact_bounds(pairs: DataFrame, n_shards: int = 16, first: str = "first_key", second: str = "second_key"):
    """``(total, [(boundary, value, n_before, n_less, n_equal)])`` for boundaries 1..n-1.

    Boundary ``b`` is the pair at 0-based position ``floor(b * total / n)`` of
    the ascending order.
    """
    keys = _keys(pairs, first, second).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        def ranks_for(total):
            return [b * total // n_shards for b in range(1, n_shards)] if total else []

        total, found = select_ranks(keys, ranks_for)
        ranks = ranks_for(total)
        return total, [(b, found[r][0], r, found[r][1], found[r][2]) for b, r in enumerate(ranks, start=1)]
    finally:
        keys.unpersist()


def exact_bounds_frame(pairs: DataFrame, n_shards: int = 16, first: str = "first_key", second: str = "second_key"):
    """The exact boundaries as a DataFrame ``boundary, bound_first, bound_second, n_before``."""
    _, bounds = exact_bounds(pairs, n_shards, first, second)
    rows = [(b, *unpack(v), before) for b, v, before, _, _ in bounds]
    return pairs.sparkSession.createDataFrame(
        rows, "boundary int, bound_first int, bound_second int, n_before bigint"
    )


def distinct_bounds_frame(
    pairs: DataFrame, n_shards: int = 16, first: str = "first_key", second: str = "second_key"
) -> DataFrame:
    """Strictly ascending boundaries of nearly equal shards: ``boundary, bound_first, bound_second``.

    These are the exact boundaries; where a run of identical pairs fills more
    than a shard, the next boundary is the next larger pair.
    """
    _, exact = exact_bounds(pairs, n_shards, first, second)
    values: list[int] = []
    for _, value, *_ in exact:
        values.append(value if not values or value > values[-1] else values[-1] + 1)
    rows = [(b, *unpack(v)) for b, v in enumerate(values, start=1)]
    return pairs.sparkSession.createDataFrame(rows, "boundary int, bound_first int, bound_second int")


def assign_shards(
    pairs: DataFrame,
    n_shards: int = 16,
    first: str = "first_key",
    second: str = "second_key",
    tie_break=("src_file", "byte_offset"),
) -> DataFrame:
    """Add ``shard`` so that shards in order hold the pairs in ascending order.

    Rows are placed by their rank: shard ``s`` starts at exact boundary ``s``.
    Rows equal to a boundary value are spread over the ranks of their run by a
    hash of ``tie_break``, so even a huge run of identical pairs is split
    evenly.  The law "A before B implies shard(A) <= shard(B)" holds, and every
    shard holds ``total / n_shards`` rows up to hash noise inside such runs.
    """
    total, bounds = exact_bounds(pairs, n_shards, first, second)
    k = pack(F.col(first), F.col(second))
    if not bounds:
        return pairs.withColumn("shard", F.lit(0))
    runs = {v: (less, equal) for _, v, _, less, equal in bounds}
    starts = [before for _, _, before, _, _ in bounds]
    values = sorted(runs)
    h = F.xxhash64(*[F.col(c) for c in tie_break]).bitwiseAND(F.lit((1 << 52) - 1)) / F.lit(float(1 << 52))
    pos = None
    for v in values:
        less, equal = runs[v]
        expr = F.lit(less) + F.floor(h * F.lit(equal))
        pos = F.when(k == F.lit(v), expr) if pos is None else pos.when(k == F.lit(v), expr)
    by_value = sum((k >= F.lit(v)).cast("int") for _, v, _, _, _ in bounds)
    by_rank = sum((F.lit(s) <= F.col("_pos")).cast("int") for s in starts)
    return (
        pairs.withColumn("_pos", pos)
        .withColumn("shard", F.when(F.col("_pos").isNull(), by_value).otherwise(by_rank).cast("int"))
        .drop("_pos")
    )


def total_order_sort(pairs: DataFrame, n_shards: int = 16, first: str = "first_key", second: str = "second_key", **kw):
    """Pairs placed so partition ``i`` is shard ``i`` and sorted; concatenated in order they are sorted."""
    sharded = assign_shards(pairs, n_shards, first, second, **kw)
    return sharded.repartitionById(n_shards, "shard").sortWithinPartitions(first, second)
