"""Merkle manifests: one digest for a dataset, and for each of its rows a short proof that it belongs to it.

The rows of a group, in order of their key, are the leaves of a tree: every three
neighbours become the digest of their digests, level by level, until one is
left.  The groups' roots form a tree of the same kind.

Builders work on aligned stretches of leaves and append every node to their log when it is
complete, which is postorder.  How many nodes precede one follows from the
sizes of the subtrees before it, so a node's place in the log is a formula of its level and number, and a
proof reads its siblings there without any index.  What the builders leave on top are
the leaves of the next round of builders.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.lookups import broadcast_if_small
from recordflow.llm.names import unused
from recordflow.llm.ordered import with_row_number
from recordflow.session import checkpointed
from recordflow.tasks import ship_by_value

ship_by_value(__name__)

FAN = 3
#: Levels that a builder adds to its leaves, and the leaves it takes for that.
LEVELS = 9
STRETCH = FAN**LEVELS
#: One entry per level: the digests before and after a node among its parent's children.
PROOF = "array<struct<before:string,after:string>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of the columns' values as text, each with its length in bytes before it, so that no two rows read alike."""

    def field(c: Column) -> Column:
        text = c.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, columns)).cast("binary"), 256)


def levels_above(leaves: int) -> int:
    """Levels that ``leaves`` leaves need until one node is left."""
    levels = 0
    while FAN**levels < leaves:
        levels += 1
    return levels


def build_log(digests: list[str], levels: int) -> list[str]:
    """The digests of all nodes over ``digests``, in the order in which they are complete."""
    log, waiting = [], [[] for _ in range(levels + 1)]

    def add(digest: str, level: int):
        log.append(digest)
        waiting[level].append(digest)
        if len(waiting[level]) == FAN and level < levels:
            close(level)

    def close(level: int):
        children = "".join(waiting[level])
        waiting[level].clear()
        add(sha256(children.encode()).hexdigest(), level + 1)

    for digest in digests:
        add(digest, 0)
    for level in range(levels):
        if waiting[level]:
            close(level)
    return log


def place_in_log(level: int, number: np.ndarray, leaves: int, levels: int) -> np.ndarray:
    """Where the log of ``leaves`` leaves holds the nodes ``number`` of ``level``.

    When a node is complete, so are all subtrees that end at or before its last
    leaf, except those that hold it.
    """
    end = np.minimum((number + 1) * FAN**level, leaves)
    complete = sum(-(-end // FAN**k) for k in range(levels + 1))
    return complete - (levels - level) - 1


def _built(table: pa.Table) -> pa.Table:
    """The log of one stretch of leaves."""
    table = table.sort_by("place")
    tree, first, alone = (table[c][0].as_py() for c in ("tree", "place", "alone"))
    levels = levels_above(len(table)) if alone else LEVELS
    log = build_log(table["digest"].to_pylist(), levels)
    packed = bytes.fromhex("".join(log))
    return pa.table(
        {
            "tree": [tree], "place": [first // STRETCH], "leaves": [len(table)], "levels": [levels],
            "log": pa.array([packed], pa.binary()), "digest": [log[-1]],
        }
    )


_LOGS = "tree bigint, place bigint, leaves bigint, levels bigint, log binary, digest string"


def _stretch() -> Column:
    return F.expr(f"place div {STRETCH}")


def build_trees(leaves: DataFrame) -> list[DataFrame]:
    """The stored logs of each round of builders over ``leaves`` (``tree``, ``place`` from 0 in each tree, ``digest``).

    A log has a row for each stretch; its ``place`` numbers the stretches of a
    tree and ``digest`` is its topmost node.  The last round has one row per tree.
    """
    rounds = []
    while True:
        sizes = leaves.groupBy("tree").agg((F.count("*") <= STRETCH).alias("alone"))
        nodes = leaves.select("tree", "place", "digest").join(broadcast_if_small(checkpointed(sizes)), "tree")
        logs = checkpointed(nodes.groupBy("tree", _stretch()).applyInArrow(_built, _LOGS))
        rounds.append(logs)
        # Trees of one stretch are complete; they pass through the next rounds as single leaves.
        if logs.where("place > 0").isEmpty():
            return rounds
        leaves = logs


def _proved(nodes: pa.Table, logs: pa.Table) -> pa.Table:
    """``nodes`` of one stretch with their proofs: siblings from the stretch's log, then the proof of its topmost node."""
    leaves, levels, log, above = (logs[c][0].as_py() for c in ("leaves", "levels", "log", "above"))
    place = nodes["place"].to_numpy() % STRETCH
    before, after, entries = [], [], []
    for level in range(levels):
        count = -(-leaves // FAN**level)
        at = (32 * place_in_log(level, np.arange(count), leaves, levels)).tolist()
        digests = [log[a : a + 32].hex() for a in at]
        entries.append(len(before) + place // FAN**level)
        for run in range(0, count, FAN):
            siblings = digests[run : run + FAN]
            before += ["".join(siblings[:i]) for i in range(len(siblings))]
            after += ["".join(siblings[i + 1 :]) for i in range(len(siblings))]
    entries += [np.full(len(place), len(before) + i) for i in range(len(above))]
    before += [a["before"] for a in above]
    after += [a["after"] for a in above]
    chosen = pa.array(np.stack(entries, 1).ravel() if entries else np.zeros(0, np.int64))
    sides = [pa.array(side, pa.string()).take(chosen) for side in (before, after)]
    offsets = pa.array(np.arange(len(place) + 1) * len(entries), pa.int32())
    proofs = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(sides, ["before", "after"]))
    return nodes.append_column("proof", proofs)


def prove(nodes: DataFrame, rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """``nodes`` with column ``proof``, from the logs of :func:`build_trees` for them.

    ``above`` (``tree``, ``above``) continues the proofs beyond each tree's root.  Nodes meet the log of their
    own stretch only.
    """
    for depth in reversed(range(len(rounds))):
        logs = rounds[depth].join(above, ["tree", "place"] if "place" in above.columns else "tree")
        members = nodes if depth == 0 else rounds[depth - 1].select("tree", "place")
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in members.schema)
        both = members.groupBy("tree", _stretch()).cogroup(logs.groupBy("tree", "place"))
        proved = both.applyInArrow(_proved, f"{schema}, proof {PROOF}")
        if depth:
            above = checkpointed(proved.withColumnRenamed("proof", "above"))
    return proved


def with_proofs(rows: DataFrame, group: str, key: str, digest: str) -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``proof``, the siblings on the way from a row's digest to the root.

    The trees of the values of ``group`` (null first, then by bytes) hold their
    rows in order of ``key``; rows with the same key follow their digests.  A
    lone row's digest is its group's root, and a lone group's root that of all.  Pass few and short columns:
    the rows are stored and shuffled.  Columns with the names of the new ones are replaced.
    """
    rows = rows.drop("subroot", "root", "proof")
    names = unused(rows, "_row", "_group")
    numbered = with_row_number(checkpointed(rows), [group, key, digest], names[0])
    groups = numbered.groupBy(F.col(group).alias("group")).agg(F.min(names[0]).alias("first"))
    groups = with_row_number(groups, ["group"], "tree")
    own = F.struct("tree", "first", "group").alias(names[1])
    placed = numbered.join(broadcast_if_small(groups.select(own)), F.col(group).eqNullSafe(F.col(f"{names[1]}.group")))
    packed = placed.select(
        F.col(f"{names[1]}.tree").alias("tree"),
        (F.col(names[0]) - F.col(f"{names[1]}.first")).alias("place"),
        F.col(digest).alias("digest"),
        F.struct(*(F.col(f"`{c}`") for c in rows.columns)).alias("row"),
    )
    leaves = checkpointed(packed)
    rounds = build_trees(leaves)
    # The groups' roots are the leaves of one more tree.
    subroots = rounds[-1].select(F.lit(0).cast("bigint").alias("tree"), F.col("tree").alias("place"), "digest")
    top = build_trees(subroots)
    nothing = F.array().cast(PROOF)
    of_groups = prove(subroots, top, top[-1].select("tree", nothing.alias("above")))
    root = top[-1].first()  # one row, none for an empty dataset
    known = of_groups.select(F.col("place").alias("tree"), F.col("digest").alias("subroot"), F.col("proof").alias("above"))
    known = checkpointed(known)
    proved = prove(leaves, rounds, known.select("tree", "above"))
    ends = broadcast_if_small(known.select("tree", "subroot"))
    return proved.join(ends, "tree").select("row.*", "subroot", F.lit(root and root.digest).alias("root"), "proof")


def folded(digest: str | Column, proof: str | Column) -> Column:
    """The root that a row's digest leads to by its proof."""
    start = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(
        proof, start, lambda node, at: F.sha2(F.concat(at["before"], node, at["after"]).cast("binary"), 256)
    )


def siblings(proof: str | Column) -> Column:
    """The digests of a proof in one text, from the row up to the root."""
    return F.array_join(F.transform(proof, lambda at: F.concat(at["before"], at["after"])), "")
