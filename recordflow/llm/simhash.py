"""Near-duplicate texts by SimHash fingerprints, found through the anchors of a covering code.

Fingerprints have 64 bits.  Two that differ in at most five bits differ in at
most two bits in one of two 31-bit halves.  The anchors of a half are the
code words of the perfect Hamming code of length 31: every value lies within
one bit of an anchor (the covering radius).  Halfway between two values that
differ in two bits lies a value one bit from both, and its anchor is within
two bits of both.  So each fingerprint is copied to every anchor within the
covering radius plus half the threshold of a half - sixteen at most - and all
links meet at some anchor; there are 2**26 anchors a half to share the work.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordflow.llm.components import connected_components
from recordflow.llm.texts import by_text
from recordflow.session import checkpointed
from recordflow.tasks import ship_by_value

ship_by_value(__name__)

MAX_DISTANCE = 5
SEED = 42
#: Fingerprints of one anchor compared in one piece; larger groups are compared in pairs of blocks.
BLOCK = 2000
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text's word shingles as an unsigned integer; 0 for a text without words.

    A-Z are lower-cased, words end at ASCII white space, shingles (repeats
    included) are joined by spaces and hashed with XXH64.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    data = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])
    n = max(1, len(words) - shingle_words + 1)
    spans = zip(starts[:n].tolist(), (ends[-n:] - 1).tolist())
    hashes = np.fromiter((xxh64_intdigest(data[a:z], SEED) for a, z in spans), np.uint64, n)
    octets = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    set_in = (np.bincount(octets.ravel(), minlength=2048).reshape(8, 256) @ _BYTE_BITS).ravel()
    return int.from_bytes(np.packbits(2 * set_in > n, bitorder="little").tobytes(), "little")


def fingerprints(shingle_words: int):
    """Column function: a text column to :func:`fingerprint`, as the long with the same bits."""

    def start():
        return lambda texts: pa.array(
            np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64), pa.int64()
        )

    return by_text(start, "bigint")


def hex_of(fingerprint_col) -> F.Column:
    """Sixteen lowercase hex digits of a fingerprint column."""
    return F.lower(F.lpad(F.hex(fingerprint_col), 16, "0"))


def _anchors(values: DataFrame) -> DataFrame:
    """``anchor`` and ``fp`` for every anchor near either half of each fingerprint.

    The syndrome of a value is the exclusive or of the positions (1 to 31) of
    its set bits; flipping a set of bits whose positions have that exclusive
    or gives a code word.
    """
    halves = values.select("fp", F.explode(F.array(F.lit(0), F.lit(32))).alias("low_bit"))
    x = F.expr("shiftrightunsigned(fp, low_bit) & 2147483647L")
    positions = [sum(1 << (p - 1) for p in range(1, 32) if p >> k & 1) for k in range(5)]
    syndrome = " | ".join(f"shiftleft(bit_count(x & {m}L) & 1, {k})" for k, m in enumerate(positions))
    flips = (
        halves.withColumn("x", x)
        .withColumn("s", F.expr(syndrome))
        .withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(31))))
        .where("i < (i ^ s) or (s = 0 and i = 0)")
    )
    bit = "(case when {0} = 0 then 0L else shiftleft(1L, {0} - 1) end)"
    code_word = f"x ^ {bit.format('i')} ^ {bit.format('(i ^ s)')}"
    return flips.select(F.expr(f"shiftleft({code_word}, 1) | (low_bit div 32)").alias("anchor"), "fp")


def _links_within(distance: int):
    """Column function: arrays of fingerprints to the links that join each group within ``distance`` bits."""

    def joined(fps: np.ndarray) -> tuple[list[int], list[int]]:
        roots, members = [], []
        left = np.unique(fps).view(np.uint64)
        while len(left) > 1:
            root, left = left[0], left[1:]
            front = [root]
            while front and len(left):
                near = np.bitwise_count(left ^ front.pop()) <= distance
                if near.any():
                    front.extend(found := left[near])
                    members.extend(found.view(np.int64).tolist())
                    roots.extend([int(root.view(np.int64))] * len(found))
                    left = left[~near]
        return roots, members

    def links(groups: pa.Array) -> pa.Array:
        offsets, values = groups.offsets.to_numpy(), groups.values.to_numpy(zero_copy_only=False)
        roots, members, ends = [], [], [0]
        for a, z in zip(offsets, offsets[1:]):
            r, m = joined(values[a:z])
            roots += r
            members += m
            ends.append(len(roots))
        pairs = pa.StructArray.from_arrays([pa.array(roots, pa.int64()), pa.array(members, pa.int64())], ["a", "b"])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs)

    return F.arrow_udf(links, "array<struct<a:bigint,b:bigint>>")


def near_links(values: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect the distinct fingerprints ``fp`` of ``values`` within ``distance`` bits.

    A group of mutually close fingerprints gets one link fewer than members,
    not all its pairs.  Anchors with more than ``BLOCK`` fingerprints are
    compared block by block, in as many tasks as there are pairs of blocks.
    """
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"distance must be 0 to {MAX_DISTANCE}")
    at_anchor = Window.partitionBy("anchor")
    shared = checkpointed(_anchors(values).withColumn("n", F.count("*").over(at_anchor)).where("n > 1"))
    blocks = shared.withColumn("k", F.expr(f"cast(ceil(n / {BLOCK}) as int)"))
    blocks = blocks.withColumn("mine", F.expr("pmod(xxhash64(fp), k)"))
    blocks = blocks.withColumn("other", F.explode(F.expr("sequence(0, k - 1)")))
    met = blocks.groupBy("anchor", F.least("mine", "other"), F.greatest("mine", "other"))
    groups = met.agg(F.sort_array(F.collect_list("fp")).alias("fps")).select("fps").where(F.size("fps") > 1).distinct()
    return groups.select(F.explode(_links_within(distance)("fps")).alias("link")).select("link.a", "link.b").distinct()


def near_duplicates(docs: DataFrame, key: str, text: str, shingle_words: int, distance: int) -> DataFrame:
    """``key``, ``fp`` and ``component``: the smallest key that near-duplicate links reach from each row.

    Texts link when their fingerprints differ in ``distance`` bits or fewer;
    texts without words have fingerprint 0 and link like any other.  Repeated
    rows stay; rows with a null key count as texts, but never name a
    component unless no other row can.  Other columns are left out.
    """
    prints = checkpointed(docs.select(F.col(key).alias("_key"), fingerprints(shingle_words)(text).alias("fp")))
    distinct = prints.groupBy("fp").agg(F.min("_key").alias("first"))
    roots = connected_components(near_links(distinct, distance)).withColumnRenamed("node", "fp")
    linked = checkpointed(distinct.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp")))
    names = linked.groupBy("root").agg(F.min("first").alias("component"))
    named = linked.join(names, "root").select("fp", "component")
    return prints.join(named, "fp").select(F.col("_key").alias(key), "fp", "component")
