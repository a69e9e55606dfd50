"""How far the sources of a language differ in their words.

Every language keeps the terms that enough of its documents use.  They are
compiled into minimal acyclic transducers, which give each term its place in
the sorted vocabulary; all texts then stream through these to count the terms of
every source.  Counts become smoothed shares in billionths, and the difference
of two shares weighs the more the rarer the term.  All arithmetic is exact, so results do not
depend on how the work is divided, and equal values are ranked by ordinal.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.llm.ordered import with_row_number
from recordflow.llm.transducer import Transducer
from recordflow.session import checkpointed, work_dir
from recordflow.tasks import ship_by_value

ship_by_value(__name__)

#: Documents of its language that a term must occur in.
MIN_DOCUMENTS = 10
TOP_TERMS = 10
#: Terms of one transducer, and bytes of transducers that a task holds; larger vocabularies take more passes.
TRANSDUCER_TERMS = 500_000
PASS_BYTES = 64 << 20
#: Terms whose shares are compared at a time, for all sources of a language.
COMPARED_TERMS = 4096
BILLION = 1_000_000_000

#: A term is a run of ASCII letters and characters beyond ASCII.
_TERMS = re.compile(rb"[A-Za-z\x80-\xff]+").findall
_IN_TERM = np.array([bool(_TERMS(bytes([b]))) for b in range(256)])
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_ROWS_AT_ONCE = 256


def _slices(batches):
    """``lang``, ``source`` and ``text`` of a few rows at a time."""
    for batch in batches:
        for at in range(0, len(batch), _ROWS_AT_ONCE):
            yield batch.slice(at, _ROWS_AT_ONCE).to_pydict()


def _document_counts(batches):
    """How many documents of each language hold each term, in parts of bounded size."""
    counts, size = defaultdict(Counter), 0

    def part():
        langs = pa.array([lang for lang, terms in counts.items() for _ in terms], pa.string())
        terms = pa.array([t.decode() for terms in counts.values() for t in terms], pa.string())
        documents = pa.array([n for terms in counts.values() for n in terms.values()], pa.int64())
        return pa.RecordBatch.from_arrays([langs, terms, documents], ["lang", "term", "documents"])

    for rows in _slices(batches):
        for lang, text in zip(rows["lang"], rows["text"]):
            data = text.encode().lower()
            counts[lang].update(set(_TERMS(data)))
            size += len(data)
        if size > 64 << 20 or sum(map(len, counts.values())) > 300_000:
            yield part()
            counts.clear()
            size = 0
    yield part()


def kept_terms(texts: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``lang``, ``term`` and ``ordinal`` of the terms in at least ``min_documents`` documents of their language.

    Ordinals are gapless over all languages and ascend with the terms' bytes within each.
    """
    found = texts.mapInArrow(_document_counts, "lang string, term string, documents bigint")
    kept = found.groupBy("lang", "term").agg(F.sum("documents").alias("documents")).where(f"documents >= {min_documents}")
    return with_row_number(checkpointed(kept.select("lang", "term")), ["lang", "term"], "ordinal")


def _compiled(table: pa.Table) -> pa.Table:
    rows = sorted(zip(table["ordinal"].to_pylist(), table["term"].to_pylist()))
    automaton = Transducer.build(term.encode() for _, term in rows).to_bytes()
    lang = table["lang"][0].as_py()
    return pa.table({"lang": [lang], "first": [rows[0][0]], "automaton": pa.array([automaton], pa.binary())})


def transducers(vocabulary: DataFrame, terms: int = TRANSDUCER_TERMS) -> DataFrame:
    """``lang``, ``first`` (the ordinal of its first term) and ``automaton`` for every ``terms`` terms of a language."""
    blocks = vocabulary.groupBy("lang", F.expr(f"ordinal div {terms}"))
    return blocks.applyInArrow(_compiled, "lang string, first bigint, automaton binary")


def _passes(compiled: DataFrame):
    """The stored transducers, as many at a time as a task may hold."""
    chosen, size = [], 0
    for row in compiled.toLocalIterator():
        if chosen and size + len(row.automaton) > PASS_BYTES:
            yield chosen
            chosen, size = [], 0
        chosen.append((row.lang, row.first, bytes(row.automaton)))
        size += len(row.automaton)
    if chosen:
        yield chosen


def _recounted(chosen: list[tuple[str, int, bytes]]):
    """Task function: how often each term of the ``chosen`` transducers occurs in each source's texts."""

    def terms_in(texts: list[str], automata):
        """For every term found in ``texts``: the number of its text, and its ordinal."""
        encoded = [t.encode() for t in texts]
        data = np.frombuffer(b"\0".join([*encoded, b""]), np.uint8)
        inside = np.concatenate([[False], _IN_TERM[data]])  # every text ends in a byte outside of terms
        starts, ends = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])
        text_ends = np.cumsum([len(t) + 1 for t in encoded])
        text_of = np.searchsorted(text_ends, starts, "right")
        for first, automaton in automata:
            ordinals = automaton.ordinals(_LOWER[data], starts, ends)
            known = ordinals >= 0
            yield text_of[known], ordinals[known] + first

    def run(batches):
        automata = defaultdict(list)
        for lang, first, data in chosen:
            automata[lang].append((first, Transducer.from_bytes(data)))
        groups: dict[tuple, int] = {}
        found, size = [], 0

        def part():
            codes, counts = np.unique(np.concatenate(found) if found else np.zeros(0, np.int64), return_counts=True)
            names = [*groups]
            at = pa.array(codes >> 40)
            columns = [pa.array([n[i] for n in names], pa.string()).take(at) for i in (0, 1)]
            columns += [pa.array(codes & ((1 << 40) - 1)), pa.array(counts)]
            return pa.RecordBatch.from_arrays(columns, ["lang", "source", "ordinal", "n"])

        for rows in _slices(batches):
            for lang in automata.keys() & set(rows["lang"]):
                own = [(s, t) for lg, s, t in zip(rows["lang"], rows["source"], rows["text"]) if lg == lang]
                group = np.array([groups.setdefault((lang, s), len(groups)) for s, _ in own])
                for text_of, ordinals in terms_in([t for _, t in own], automata[lang]):
                    found.append(group[text_of] << 40 | ordinals)
                    size += len(ordinals)
            if size > 4_000_000 or len(groups) > 1_000_000:
                yield part()
                groups.clear()
                found.clear()
                size = 0
        yield part()

    return run


def term_counts(texts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``ordinal`` and ``n``: how often each source uses each term of ``vocabulary``.

    All texts are streamed through the vocabulary's transducers, once for every ``PASS_BYTES`` of them.
    """
    spark, out = texts.sparkSession, work_dir(texts.sparkSession, "term-counts")
    schema = "lang string, source string, ordinal bigint, n bigint"
    spark.createDataFrame([], schema).write.parquet(out)
    for chosen in _passes(checkpointed(transducers(vocabulary))):
        of_these = texts.where(F.col("lang").isin(list({lang for lang, _, _ in chosen})))
        counts = of_these.mapInArrow(_recounted(chosen), schema)
        counts.groupBy("lang", "source", "ordinal").agg(F.sum("n").alias("n")).write.mode("append").parquet(out)
    return spark.read.schema(schema).parquet(out)


def _share(n: str, total: str, kept: str) -> Column:
    """The smoothed share of a term in billionths; decimals keep counts of any size exact."""
    return F.expr(f"1 + (cast({n} + 2 as decimal(20,0)) * {BILLION}) div ({total} + 2 * {kept})")


def _distance(p, q):
    return (p - q) * (p - q) // (p + q)


def _pair_sums(unseen: dict[str, dict[str, int]]):
    """Group function: the summed distance of every two sources over the terms of one block.

    ``unseen`` holds, for each language and source, the share of a term that the source lacks.
    """

    def sums(table: pa.Table) -> pa.Table:
        lang = table["lang"][0].as_py()
        names = list(unseen[lang])
        place = {s: i for i, s in enumerate(names)}
        terms, row = np.unique(table["ordinal"].to_numpy(), return_inverse=True)
        shares = np.tile(np.array([*unseen[lang].values()], np.int64), (len(terms), 1)).T.copy()
        shares[[place[s] for s in table["source"].to_pylist()], row] = table["p"].to_numpy()
        found = [
            (names[i], names[j], int(_distance(shares[i], shares[j]).sum())) for i in range(len(names)) for j in range(i)
        ]
        one, other, value = zip(*found) if found else ((), (), ())
        columns = {"one": pa.array(one, pa.string()), "other": pa.array(other, pa.string()), "value": pa.array(value, pa.int64())}
        return pa.table({"lang": pa.array([lang] * len(found), pa.string()), **columns})

    return sums


def divergence(docs: DataFrame, text: str, lang: str, source: str, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """How each source differs from the other sources of its language, and by which terms.

    Terms are runs of ASCII letters and characters beyond ASCII, with A-Z
    lower-cased.  A term with count ``n`` among ``N`` counts of ``V`` kept terms
    has the share ``1 + (n + 2) * 10^9 div (N + 2 V)``; two shares ``p`` and
    ``q`` lie ``(p - q)^2 div (p + q)`` apart.  Returns ``lang``, ``source``,
    ``part``, ``item``, ``value`` and ``rank`` (from 1, largest value first):

    * part ``pair``: for every other source of the language, the distance summed over all kept terms;
    * part ``term``: the ``TOP_TERMS`` terms that the source uses more than its language does.

    Null texts, languages and sources count as empty ones.  Sources without any
    kept term have pairs but no terms; in a language without kept terms all
    pairs have the value 0.  Equal values are ranked by the item's bytes.
    """
    columns = {"lang": lang, "source": source, "text": text}
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for name, c in columns.items()))
    vocabulary = kept_terms(texts, min_documents)
    counts = term_counts(texts, vocabulary)

    kept = vocabulary.groupBy("lang").agg(F.count("*").alias("kept"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = texts.select("lang", "source").distinct().join(kept, "lang", "left").join(totals, ["lang", "source"], "left")
    sources = checkpointed(sources.fillna(0, ["kept", "total"]))

    usual = counts.groupBy("lang", "ordinal").agg(F.sum("n").alias("usual_n"))
    usual_total = sources.groupBy("lang").agg(F.sum("total").alias("usual_total"))
    shares = counts.join(sources, ["lang", "source"]).withColumn("p", _share("n", "total", "kept"))
    compared = shares.join(usual, ["lang", "ordinal"]).join(usual_total, "lang")
    compared = compared.withColumn("q", _share("usual_n", "usual_total", "kept")).where("p > q")
    of_source = Window.partitionBy("lang", "source")
    by_value = of_source.orderBy(F.desc("value"), "ordinal")
    top = compared.withColumn("value", F.expr("(p - q) * (p - q) div (p + q)")).withColumn("rank", F.row_number().over(by_value))
    terms = top.where(F.col("rank") <= TOP_TERMS).join(vocabulary.select("ordinal", F.col("term").alias("item")), "ordinal")

    # One row per source: far fewer than the pairs that are asked for.
    unseen = defaultdict(dict)
    for r in sources.where("kept > 0").collect():
        unseen[r.lang][r.source] = 1 + 2 * BILLION // (r.total + 2 * r.kept)
    blocks = shares.select("lang", "source", "ordinal", "p").groupBy("lang", F.expr(f"ordinal div {COMPARED_TERMS}"))
    sums = blocks.applyInArrow(_pair_sums(dict(unseen)), "lang string, one string, other string, value bigint")
    apart = checkpointed(sums.groupBy("lang", "one", "other").agg(F.sum("value").alias("value")))
    both = apart.toDF("lang", "source", "item", "value").union(apart.select("lang", "other", "one", "value"))
    others = sources.select("lang", F.col("source").alias("item"))
    pairs = sources.select("lang", "source").join(others, "lang").where("source <> item")
    pairs = pairs.join(both, ["lang", "source", "item"], "left").fillna(0, ["value"])
    pairs = pairs.withColumn("rank", F.row_number().over(of_source.orderBy(F.desc("value"), "item")))

    result = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).select(result).union(terms.withColumn("part", F.lit("term")).select(result))
