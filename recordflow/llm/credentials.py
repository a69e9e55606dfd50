"""Secrets in texts, told apart by how many owners share them.

Patterns find candidates; what a candidate is worth shows in the corpus.  A key
that many owners and repositories publish is a documentation example that was
copied around; one that a single owner uses looks live.  Everything here is
Spark SQL, so texts never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.llm.names import unused
from recordflow.session import checkpointed

#: Kind of secret: its pattern, the group that holds the secret itself, and that group's least length.
KINDS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
    "issued": (
        r"gh[opsru]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{20,}|AIza[A-Za-z0-9_-]{35}"
        r"|sk_live_[A-Za-z0-9]{16,}|eyJ[A-Za-z0-9_-]{16,}\.eyJ[A-Za-z0-9_-]{16,}\.[A-Za-z0-9_-]{16,}",
        0,
        16,
    ),
}
BASE_KINDS = ("assign", "access", "hex")
#: Any text with a secret matches this.
SIGN = r"(?i:passw(?:or)?d|secret|token|api_?key)[\x22']?\x20*[:=]|AKIA|[0-9a-f]{32}|gh[opsru]_|xox[abprs]-|AIza|sk_live_|eyJ"
#: A secret that at least so many owners publish is a copied example.
COPIED_BY_OWNERS = 5
MASK = "[secret]"


def suspect_id(text: str) -> Column:
    """A digest of the texts that may hold a secret; null for all others."""
    return F.when(F.col(text).rlike(SIGN), F.sha2(text, 256))


def _candidates(texts: DataFrame) -> DataFrame:
    """``id``, ``kind``, ``start``, ``end`` (code points, end exclusive) and ``secret`` of every match.

    Positions are running sums over what lies between and in the matches.
    """
    found = []
    for order, (kind, (pattern, group, least)) in enumerate(KINDS.items()):
        regex = F.lit(pattern)
        gaps = F.transform(F.split("text", pattern, -1), F.length)
        matches = F.arrays_zip(
            F.regexp_extract_all("text", regex, F.lit(0)).alias("match"),
            F.regexp_extract_all("text", regex, F.lit(group)).alias("secret"),
        )
        found.append(
            F.struct(
                F.lit(kind).alias("kind"), F.lit(order).alias("order"), F.lit(least).alias("least"),
                gaps.alias("gaps"), matches.alias("matches"),
            )
        )
    kinds = texts.select("id", F.explode(F.array(*found)).alias("k"))
    each = kinds.select("id", "k.kind", "k.order", "k.least", "k.gaps", F.posexplode("k.matches").alias("at", "m"))
    rows = each.select(
        "id", "kind", "order", "least", "at", F.expr("gaps[at]").alias("gap"), F.length("m.match").alias("chars"), "m.secret"
    )
    so_far = Window.partitionBy("id", "kind").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.withColumn("end", F.sum(F.col("gap") + F.col("chars")).over(so_far))
    placed = placed.withColumn("start", F.col("end") - F.col("chars"))
    return placed.where("length(secret) >= least").select("id", "kind", "order", "start", "end", "secret")


def find_secrets(docs: DataFrame, text: str, owner: str, repository: str) -> DataFrame:
    """``id``, ``spans`` and ``live`` for every distinct text that holds a secret; see :func:`suspect_id`.

    ``spans`` lists ``start``, ``end``, ``kind``, ``owners``, ``repositories``
    (how many of each publish the secret) and ``copied``, in order of start and
    kind.  ``live`` holds the stretches to hide: secrets that are not copied
    examples, overlaps merged away.  Secrets of :data:`BASE_KINDS` are always
    listed, others only if they are not copied.  Null owners count as one.
    """
    suspects = docs.select(
        suspect_id(text).alias("id"), F.col(text).alias("text"), F.col(owner).alias("owner"), F.col(repository).alias("repository")
    ).where("id is not null")
    candidates = checkpointed(_candidates(suspects.select("id", "text").dropDuplicates(["id"])))
    publishers = suspects.select("id", F.coalesce(F.col("owner").cast("string"), F.lit("")).alias("owner"), "repository").distinct()
    uses = candidates.select("id", F.xxhash64("secret").alias("secret")).distinct().join(publishers, "id")
    by_owner = uses.groupBy("secret", "owner", "repository").agg(F.lit(1)).groupBy("secret", "owner").agg(F.count("*").alias("n"))
    frequency = by_owner.groupBy("secret").agg(F.count("*").alias("owners"), F.sum("n").alias("repositories"))
    known = candidates.withColumn("secret", F.xxhash64("secret")).join(frequency, "secret")
    judged = known.withColumn("copied", F.col("owners") >= COPIED_BY_OWNERS)
    judged = judged.where(F.col("kind").isin(*BASE_KINDS) | ~F.col("copied"))
    earlier = Window.partitionBy("id").orderBy("start", F.desc("end"), "order").rowsBetween(Window.unboundedPreceding, -1)
    reach = F.max(F.when(~F.col("copied"), F.col("end"))).over(earlier)
    hidden = F.when(~F.col("copied") & (F.coalesce(reach, F.lit(0)) < F.col("end")), F.greatest("start", F.coalesce(reach, F.lit(0))))
    span = F.struct("start", "order", "end", "kind", "owners", "repositories", "copied")
    listed = judged.withColumn("hide", hidden).groupBy("id").agg(
        F.sort_array(F.collect_list(span)).alias("spans"),
        F.sort_array(F.collect_list(F.when(F.col("hide").isNotNull(), F.struct(F.col("hide").alias("start"), "end")))).alias("live"),
    )
    return checkpointed(listed)


def with_secrets(docs: DataFrame, text: str, owner: str, repository: str, name: str = "secrets") -> DataFrame:
    """``docs`` with a struct column ``name``: the ``spans`` and ``live`` stretches of each text.

    The struct is null for texts without secrets, null and empty texts
    included.  A column called ``name`` is replaced; all other columns stay.
    Only texts that may hold a secret are joined; the rest pass through.
    """
    number, secret = unused(docs, "_id", "_found")
    found = find_secrets(docs, text, owner, repository).select(F.struct("id", "spans", "live").alias(secret))
    rest = docs.drop(name)
    suspects = rest.withColumn(number, suspect_id(text)).where(F.col(number).isNotNull())
    joined = suspects.join(found, F.col(number) == F.col(f"{secret}.id"), "left")
    joined = joined.withColumn(name, F.col(secret).dropFields("id")).drop(number, secret)
    clean = rest.where(F.coalesce(~F.col(text).rlike(SIGN), F.lit(True)))
    return joined.unionByName(clean.withColumn(name, F.lit(None).cast(joined.schema[name].dataType)))


def masked(text: str, secrets: str = "secrets") -> Column:
    """The text with its live secrets replaced by ``MASK``; copied examples stay."""
    live = f"{secrets}.live"
    pieces = F.transform(
        live,
        lambda s, i: F.concat(
            F.substring(
                F.col(text),
                F.when(i > 0, F.element_at(live, i)["end"]).otherwise(0) + 1,
                s["start"] - F.when(i > 0, F.element_at(live, i)["end"]).otherwise(0),
            ),
            F.lit(MASK),
        ),
    )
    tail = F.substring(F.col(text), F.element_at(live, -1)["end"] + 1, F.length(text))
    return F.when(F.size(live) > 0, F.concat(F.array_join(pieces, ""), tail)).otherwise(F.col(text))
