"""Benchmark items inside documents, by size-partitioned MinHash containment search.

An item is a short set of word shingles, a document a long one, so their
resemblance is tiny even when the whole item was copied.  What counts is
containment: the share of the item's shingles that the document holds.  Items
are partitioned by size, and those of a partition keep the smallest hashes of their
shingles, one more than a document may lack at the required containment.  A document
that contains the item must therefore hold at least one of them: no match is
missed.  Documents that do are verified against all of the item's shingles.
"""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import chain, repeat

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.lookups import broadcast_if_small
from recordflow.llm.names import unused
from recordflow.llm.texts import by_text
from recordflow.session import work_dir
from recordflow.tasks import ship_by_value

ship_by_value(__name__)

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
#: Text of benchmark items searched for in one pass; larger benchmarks are searched block by block.
BLOCK_CHARS = 16 << 20
_FILTER_BITS = 22


class ItemIndex:
    """Sketches and shingles of one block of benchmark items."""

    def __init__(self, texts: list[str], shingle_words: int, containment: float):
        from xxhash import xxh64_intdigest

        self.containment = containment
        self.find = re.compile(r"\w+").findall
        self.codes: dict[str, int] = {}
        self.sizes: dict[int, dict[int, list[int]]] = {}
        self.items = []
        for at, text in enumerate(texts):
            words = self.find(text.lower())
            self.codes |= {w: xxh64_intdigest(w) | 1 for w in words}
            n = min(shingle_words, len(words))
            shingles = {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if n else set()
            hashes = np.unique(self.hashes(words, n)) if n else np.zeros(0, np.uint64)
            self.items.append((n, shingles, hashes))
            largest = (1 << len(hashes).bit_length()) - 1  # of the item's size partition
            lacking = int(largest * (1 - containment) + 1e-9)
            sketch = self.sizes.setdefault(n, defaultdict(list)) if n else {}
            for h in hashes[: lacking + 1].tolist():
                sketch[h].append(at)
        self.filters = {}
        for n, sketch in self.sizes.items():
            self.filters[n] = np.zeros(1 << _FILTER_BITS, bool)
            self.filters[n][np.array(list(sketch), np.uint64) >> np.uint64(64 - _FILTER_BITS)] = True

    def hashes(self, words: list[str], n: int, codes: np.ndarray | None = None) -> np.ndarray:
        """A hash of every run of ``n`` words; words of no item share one code."""
        if codes is None:
            codes = np.fromiter(map(self.codes.get, words, repeat(0)), np.uint64, len(words))
        runs = np.zeros(max(0, len(words) - n + 1), np.uint64)
        for k in range(n):
            runs = (runs ^ codes[k : k + len(runs)]) * np.uint64(0x9E3779B97F4A7C15)
            runs ^= runs >> np.uint64(29)
        return runs

    def contained(self, text: str | None) -> list[tuple[int, float]]:
        """Positions of the items that ``text`` contains, with their containment."""
        words = self.find(text.lower()) if text else []
        if not words:
            return []
        codes = np.fromiter(map(self.codes.get, words, repeat(0)), np.uint64, len(words))
        found = []
        for n, sketch in self.sizes.items():
            runs = self.hashes(words, n, codes)
            likely = runs[self.filters[n][runs >> np.uint64(64 - _FILTER_BITS)]].tolist()
            for at in sorted({at for h in set(likely) for at in sketch.get(h, ())}):
                _, shingles, hashes = self.items[at]
                places = np.flatnonzero(np.isin(runs, hashes)).tolist()
                share = len(shingles & {tuple(words[i : i + n]) for i in places}) / len(shingles)
                if share >= self.containment:
                    found.append((at, share))
        return found


def _blocks(items: DataFrame, item_key: str, item_text: str):
    keys, texts, chars = [], [], 0
    for key, text in items.select(item_key, item_text).where(F.col(item_text).isNotNull()).toLocalIterator():
        if texts and chars + len(text) > BLOCK_CHARS:
            yield keys, texts
            keys, texts, chars = [], [], 0
        keys.append(key)
        texts.append(text)
        chars += len(text)
    yield keys, texts


def _search(keys: list, texts: list, shingle_words: int, containment: float):
    """Column function: a text column to an array of (``item``, ``containment``) for one block of items."""

    def start():
        index = ItemIndex(texts, shingle_words, containment)

        def rows(values):
            found = [index.contained(v) for v in values]
            return pa.array(
                [[{"item": keys[at], "containment": share} for at, share in f] for f in found],
                pa.list_(pa.struct([("item", pa.int64()), ("containment", pa.float64())])),
            )

        return rows

    return by_text(start, "array<struct<item:bigint,containment:double>>")


def contained_items(
    items: DataFrame, item_key: str, item_text: str, shingle_words: int = SHINGLE_WORDS, containment: float = CONTAINMENT
):
    """Column function: a text column to an array of (``item``, ``containment``), ordered by block and item.

    Words are runs of letters, digits and underscores, lower-cased; items with
    fewer words than a shingle must occur as a whole.  Null texts contain
    nothing; items without words are found nowhere.  Item keys are integers.
    Every task holds the whole benchmark; :func:`with_contained_items` searches
    benchmarks of any size.
    """
    searches = [_search(*block, shingle_words, containment) for block in _blocks(items, item_key, item_text)]
    return lambda text: F.concat(*(s(text) for s in searches))


def with_contained_items(
    docs: DataFrame, text: str, items: DataFrame, item_key: str, item_text: str, name: str = "found"
) -> DataFrame:
    """``docs`` with column ``name``: what :func:`contained_items` finds in ``text``.

    A benchmark of several blocks takes one pass over the texts for each, so
    that a task holds one block at a time.  The matches of every pass are stored
    and joined to the documents by a digest of their text.
    """
    blocks = _blocks(items, item_key, item_text)
    first, second = next(blocks), next(blocks, None)
    if second is None:
        return docs.withColumn(name, _search(*first, SHINGLE_WORDS, CONTAINMENT)(text))
    out = work_dir(docs.sparkSession, "benchmark-items")
    blocks = chain(iter([first, second]), blocks)
    del first, second
    digest = F.sha2(F.col(text).cast("binary"), 256)
    for number, block in enumerate(blocks):
        found = _search(*block, SHINGLE_WORDS, CONTAINMENT)(text)
        matches = docs.select(digest.alias("digest"), F.lit(number).alias("block"), found.alias("found"))
        matches.where(F.size("found") > 0).write.mode("append").parquet(out)
    (own,) = unused(docs, "_matches")
    stored = docs.sparkSession.read.parquet(out).groupBy("digest").agg(
        F.sort_array(F.collect_set(F.struct("block", "found"))).alias("blocks")
    )
    lookup = broadcast_if_small(stored.select(F.struct("digest", F.flatten("blocks.found").alias("found")).alias(own)))
    joined = docs.join(lookup, digest == F.col(f"{own}.digest"), "left")
    none = F.array().cast("array<struct<item:bigint,containment:double>>")
    return joined.withColumn(name, F.coalesce(f"{own}.found", none)).drop(own)
