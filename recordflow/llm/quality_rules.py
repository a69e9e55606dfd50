"""Quality rules whose limits adapt to each language and source.

Fixed cut-offs on, say, symbols per word reject whole sources that simply write
differently.  Here every measure is summarised in a mergeable quantile sketch
per language and source; a document is rejected when it lies far above what is
usual where it comes from.  The fewer documents a source has, the more its limits
lean on those of its language, from the merged sketches of all its sources.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.names import unused
from recordflow.llm.texts import by_text
from recordflow.session import checkpointed
from recordflow.tasks import ship_by_value

ship_by_value(__name__)

WINDOW = 5
SYMBOLS = "#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_shouts"]
#: Each adaptive measure: its two counts, and how far above the usual share a document may always be.
MEASURES = {
    "symbols": ("n_symbols", "n_words", 0.2),
    "shouts": ("n_shouts", "n_words", 0.2),
    "repeated_lines": ("n_dup_lines", "n_lines", 0.3),
}
#: How many times the middle half's width a document may lie above its upper end.
FENCE = 3.0
#: With fewer documents in a language, a source's limits are blended with those of the whole language.
SMALL_SOURCE = 200


def repeated_words(words: list) -> int:
    """Words that lie in a window of ``WINDOW`` words found twice or more, the first one included."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    sums = np.zeros(n, np.uint64)
    for k in range(WINDOW):
        sums = sums * np.uint64(0x9E3779B97F4A7C15) + codes[k : k + n]
    ranked = np.sort(sums)
    twice = ranked[1:][ranked[1:] == ranked[:-1]]
    if not len(twice):
        return 0
    # Equal sums nearly always mean equal windows; the words themselves decide.
    places = np.flatnonzero(np.isin(sums, twice)).tolist()
    windows = [tuple(words[i : i + WINDOW]) for i in places]
    found = Counter(windows)
    covered = np.zeros(len(words), bool)
    for i, window in zip(places, windows):
        if found[window] > 1:
            covered[i : i + WINDOW] = True
    return int(covered.sum())


def text_counts(text: str | None) -> tuple[int, ...]:
    """The ``COUNTS`` of one text; words end at ASCII white space, lines at line feeds."""
    if not text:
        return (0,) * len(COUNTS)
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    return (
        len(words),
        len(text) - sum(map(text.count, " \t\n\v\f\r")),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        text.count("!"),
    )


def _counts():
    def start():
        def rows(texts):
            columns = np.array([text_counts(t) for t in texts], np.int64).reshape(-1, len(COUNTS)).T
            return pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], COUNTS)

        return rows

    return by_text(start, ", ".join(f"{c} bigint" for c in COUNTS))


def _shares(counts: str) -> dict[str, F.Column]:
    return {m: F.try_divide(f"{counts}.{part}", f"{counts}.{whole}") for m, (part, whole, _) in MEASURES.items()}


def _limit(sketch: F.Column, allowed: float) -> F.Column:
    low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
    return high + F.greatest(FENCE * (high - low), F.lit(allowed))


def adaptive_limits(counted: DataFrame) -> DataFrame:
    """The highest accepted value of every measure for each ``lang`` and ``source`` (nulls form groups too).

    ``counted`` has these two columns and ``counts``, the ``COUNTS`` of a text.
    """
    values = counted.where("counts.n_words > 0").select("lang", "source", *(c.alias(m) for m, c in _shares("counts").items()))
    sketches = checkpointed(
        values.groupBy("lang", "source").agg(
            F.count("*").alias("n"), *(F.kll_sketch_agg_double(m).alias(m) for m in MEASURES)
        )
    )
    whole = sketches.groupBy("lang").agg(*(F.kll_merge_agg_double(m).alias(f"all_{m}") for m in MEASURES))
    both = sketches.alias("s").join(whole.withColumnRenamed("lang", "l"), F.col("lang").eqNullSafe(F.col("l")))
    trust = F.least(F.col("n") / SMALL_SOURCE, F.lit(1.0))
    limits = []
    for m, (_, _, allowed) in MEASURES.items():
        own, usual = (_limit(F.col(sketch), allowed) for sketch in (m, f"all_{m}"))
        limits.append((trust * own + (1 - trust) * usual).alias(m))
    return checkpointed(both.select("lang", "source", *limits))


def judged(docs: DataFrame, text: str, lang: str, source: str, name: str = "quality") -> DataFrame:
    """``docs`` with a struct column ``name``: the ``COUNTS``, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ten words, or more than a fifth of the words in
    repeated windows.  ``kept``: not ``base_failed`` and no measure above the
    limit of its language and source.  Null and empty texts count no words and
    fail.  A column called ``name`` is replaced; all other columns stay.
    """
    counts = _counts()
    own, limit = unused(docs, "_counts", "_limit")
    named = docs.select(F.col(lang).alias("lang"), F.col(source).alias("source"), counts(text).alias("counts"))
    found = docs.drop(name).withColumn(own, counts(text)).join(
        adaptive_limits(named).select(F.struct("*").alias(limit)),
        F.col(lang).eqNullSafe(F.col(f"{limit}.lang")) & F.col(source).eqNullSafe(F.col(f"{limit}.source")),
        "left",
    )
    failed = F.expr(f"{own}.n_words < 10 or 100 * {own}.n_repeat_words > 20 * {own}.n_words")
    usual = F.lit(True)
    for m, share in _shares(own).items():
        usual = usual & F.coalesce(share <= F.col(f"{limit}.{m}"), F.lit(True))
    verdict = F.struct(f"{own}.*", failed.alias("base_failed"), (~failed & usual).alias("kept"))
    return found.withColumn(name, verdict).drop(own, limit)
