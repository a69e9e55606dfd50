"""Column expressions for splitting and rendering text records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def kv_fields(line: Column) -> Column:
    """At most three fields of a line split on single spaces, trailing spaces dropped.

    Runs of spaces give empty fields; tab and no-break space are ordinary
    characters.  Only the first two fields are used, so the rest of the line
    stays in the third element unsplit.
    """
    return F.split(F.rtrim(line), " ", 3)


def format_lines(cols, sep: str = "", prefix: str = "", suffix: str = "") -> Column:
    """Values cast to text and joined with literals, e.g. ``<offset>,<line>`` or ``<n> hello``."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")) if isinstance(c, str) else c.cast("string") for c in cols]
    return F.concat(F.lit(prefix), F.concat_ws(sep, *parts), F.lit(suffix))
