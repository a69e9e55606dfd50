"""Positions in a global order, computed without bringing the rows together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordflow.llm.names import unused
from recordflow.session import checkpointed


def with_row_number(df: DataFrame, order_by: list[str], name: str = "row_number") -> DataFrame:
    """Add the gapless position (from 0) of each row in the order of ``order_by``.

    Rows are dealt to partitions by range and sorted there; only one count per
    partition is summed up globally.  Rows equal in every ordering column get
    distinct numbers.
    """
    at, of, start = unused(df, "_at", "_part", "_start")
    places = checkpointed(
        df.repartitionByRange(*order_by).sortWithinPartitions(*order_by).withColumn(at, F.monotonically_increasing_id())
    )
    part, within = F.shiftright(at, 33), F.col(at).bitwiseAND(F.lit((1 << 33) - 1))
    counts = places.groupBy(part.alias(of)).agg(F.count("*").alias("rows"))
    before = Window.orderBy(of).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(of, F.coalesce(F.sum("rows").over(before), F.lit(0)).alias(start))
    # One row per partition of the exchange above, so the table is small whatever the input.
    joined = places.join(F.broadcast(starts), part == F.col(of))
    return joined.withColumn(name, F.col(start) + within).drop(at, of, start)
