"""The output-shard rule of the sort job.

A key goes to shard ``|w| mod n`` where ``w`` is ``key * 127`` wrapped to a
signed 32-bit integer, as the sort job's partitioner computes it.  The absolute
value is taken in 64 bits, so key -2147483648 gets a non-negative shard.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MULTIPLIER = 127
TWO_31 = 2147483648
TWO_32 = 4294967296


def wrap_int32(value: Column) -> Column:
    """A BIGINT expression wrapped into the signed 32-bit range."""
    return F.pmod(value + F.lit(TWO_31), F.lit(TWO_32)) - F.lit(TWO_31)


def shard_of(key: Column, n: int) -> Column:
    """Shard in ``[0, n)`` of an INT key by the multiply-by-127 rule."""
    if n < 1:
        raise ValueError("the number of shards must be positive")
    w = wrap_int32(key.cast("bigint") * F.lit(MULTIPLIER))
    return (F.abs(w) % F.lit(n)).cast("int")
