"""Reproducible shuffling into shards by a Feistel permutation of global row numbers.

The permutation is a keyed bijection on ``0 .. rows-1``: a row number is
encrypted in the smallest even-bit domain that holds all rows, and encrypted
again while the result lies outside (cycle walking).  Position ``p`` of the
shuffled order lies in shard ``p % shards`` at slot ``p // shards``, so the
shards differ by one row at most, and both directions are pure arithmetic:
any reader can compute where a row went, or which row fills a slot.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.names import unused
from recordflow.llm.ordered import with_row_number
from recordflow.tasks import ship_by_value

ship_by_value(__name__)

ROUNDS = 6


class Feistel:
    """A keyed permutation of ``0 .. rows-1`` on numpy arrays."""

    def __init__(self, rows: int, key: int):
        self.rows = rows
        self.half = max(1, (max(rows - 1, 1).bit_length() + 1) // 2)
        self.mask = np.uint64((1 << self.half) - 1)
        self.keys = [np.uint64((key * 0x9E3779B97F4A7C15 + i * 0xD1B54A32D192ED03) % 2**64) for i in range(ROUNDS)]

    def _mixed(self, x: np.ndarray, key: np.uint64) -> np.ndarray:
        x = (x ^ key) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
        return (x ^ (x >> np.uint64(32))) & self.mask

    def _step(self, x: np.ndarray, back: bool) -> np.ndarray:
        shift = np.uint64(self.half)
        left, right = x >> shift, x & self.mask
        for key in self.keys[::-1] if back else self.keys:
            if back:
                left, right = right ^ self._mixed(left, key), left
            else:
                left, right = right, left ^ self._mixed(right, key)
        return (left << shift) | right

    def _walk(self, x, back: bool) -> np.ndarray:
        x = self._step(np.asarray(x, np.uint64), back)
        while (outside := x >= self.rows).any():
            x[outside] = self._step(x[outside], back)
        return x.astype(np.int64)

    def shuffled(self, row) -> np.ndarray:
        """Position of each row number in the shuffled order."""
        return self._walk(row, False)

    def original(self, position) -> np.ndarray:
        """Row number at each shuffled position; the inverse of :meth:`shuffled`."""
        return self._walk(position, True)


def row_in_slot(rows: int, shards: int, key: int, shard: int, slot: int) -> int:
    """The global row number that fills ``slot`` of ``shard``."""
    return int(Feistel(rows, key).original([slot * shards + shard])[0])


def assign_shards(df: DataFrame, order_by: list[str], shards: int, key: int = 0) -> DataFrame:
    """Add ``shard`` (int) and ``slot`` (long, gapless from 0 in each shard) to every row.

    ``order_by`` fixes the row numbers; rows that are equal in all of it are
    interchangeable.  Nulls order first.  Columns named ``shard`` or ``slot``
    are replaced.  An empty table stays empty.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    df = df.drop("shard", "slot")
    (row,) = unused(df, "_row")
    numbered = with_row_number(df, order_by, row)
    rows = numbered.count()
    if not rows:
        return numbered.drop(row).withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")})
    permutation = Feistel(rows, key)

    def shuffled(numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.shuffled(numbers.to_numpy(zero_copy_only=False)), pa.int64())

    place = F.arrow_udf(shuffled, "long")
    placed = numbered.withColumn(row, place(row))
    shard, slot = (F.col(row) % shards).cast("int"), F.expr(f"{row} div {int(shards)}")
    return placed.withColumns({"shard": shard, "slot": slot}).drop(row)
