"""Column expressions for whitespace-separated integer pairs.

A line's tokens are its maximal runs of characters other than space, tab, LF,
CR and form feed (the delimiters of a Java ``StringTokenizer``).  Vertical tab
and no-break space are ordinary characters.  A token is a valid int when it is
an optional sign followed by ASCII digits whose value fits in 32 bits; leading
zeros are allowed.  Everything is a JVM-side expression, so parsing runs inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex character class of the delimiters: space, tab, LF, CR, form feed.
DELIMS = " \\t\\n\\r\\f"
FIRST_TOKEN = f"^[{DELIMS}]*([^{DELIMS}]+)"
SECOND_TOKEN = f"^[{DELIMS}]*[^{DELIMS}]+[{DELIMS}]+([^{DELIMS}]+)"

VALID = "valid"
BLANK = "blank"
BAD_FIRST = "bad_first"
BAD_SECOND = "bad_second"


def first_token(line: Column) -> Column:
    """The first token, or '' when the line has none."""
    return F.regexp_extract(line, FIRST_TOKEN, 1)


def second_token(line: Column) -> Column:
    """The second token, or '' when the line has fewer than two."""
    return F.regexp_extract(line, SECOND_TOKEN, 1)


def int32_value(token: Column) -> Column:
    """The token's value as INT when it is a valid 32-bit int, else null.

    The pattern admits only an optional sign and ASCII digits, so the cast
    sees nothing else; ``try_cast`` accepts any number of leading zeros and
    gives null outside the 32-bit range.
    """
    return F.when(token.rlike("^[+-]?[0-9]+$"), token.try_cast("int"))


def classify_pairs(df, col: str = "line"):
    """Add ``first_key``, ``second_key`` and ``status`` to every row.

    ``status`` is 'valid', 'blank' (no token), 'bad_first' or 'bad_second'.
    Keys are null unless the line is valid; a missing second token is 0.
    Each step is its own column, so no token is extracted or converted twice.
    """
    line = F.col(col)
    staged = (
        df.withColumn("_t1", first_token(line))
        .withColumn("_t2", second_token(line))
        .withColumn("_v1", int32_value(F.col("_t1")))
        .withColumn("_v2", int32_value(F.col("_t2")))
    )
    status = (
        F.when(F.col("_t1") == "", F.lit(BLANK))
        .when(F.col("_v1").isNull(), F.lit(BAD_FIRST))
        .when((F.col("_t2") != "") & F.col("_v2").isNull(), F.lit(BAD_SECOND))
        .otherwise(F.lit(VALID))
    )
    ok = F.col("status") == VALID
    return (
        staged.withColumn("status", status)
        .withColumn("first_key", F.when(ok, F.col("_v1")))
        .withColumn("second_key", F.when(ok, F.coalesce(F.col("_v2"), F.lit(0))))
        .drop("_t1", "_t2", "_v1", "_v2")
    )
