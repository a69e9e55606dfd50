"""Joins with lookup tables that are small as a rule, but need not be."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Lookup tables up to this many bytes, written out as JSON, go to every executor.
BROADCAST_BYTES = 32 << 20


def broadcast_if_small(lookup: DataFrame, most: int = BROADCAST_BYTES) -> DataFrame:
    """``lookup``, marked for broadcast if its measured size allows it.

    The table it is joined to then stays where it is.  Larger lookups are left
    to a shuffled join, whose hot keys adaptive execution splits.  The table is
    read once to measure it, so pass one that is stored or checkpointed.
    """
    size = lookup.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(lookup) if size <= most else lookup
