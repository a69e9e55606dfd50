"""Column functions that run a Python routine over the texts of a column, in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa

from pyspark.sql import functions as F

from recordflow.tasks import ship_by_value

ship_by_value(__name__)

#: Rows turned into Python objects at a time; an Arrow batch may hold many very long texts.
ROWS_AT_ONCE = 256


def by_text(start: Callable[[], Callable[[list], pa.Array]], returns: str):
    """A column function of one column: ``start()`` runs once per task and returns the batch routine.

    The routine gets a list of values (null as ``None``) and returns an Arrow
    array of the same length, of type ``returns``.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        routine = start()
        for batch in batches:
            pieces = [
                routine(batch.slice(at, ROWS_AT_ONCE).to_pylist()) for at in range(0, len(batch), ROWS_AT_ONCE)
            ]
            yield pa.concat_arrays(pieces) if pieces else routine([])

    return F.arrow_udf(run, returns)
