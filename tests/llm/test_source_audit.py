"""Term transducers and the comparison of sources, against plain Python versions on rows made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from recordflow.llm import source_audit
from recordflow.llm.transducer import Transducer

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def ordinals(automaton, words):
    data = np.frombuffer(b"".join(words), np.uint8)
    ends = np.cumsum([len(w) for w in words])
    return automaton.ordinals(data, ends - [len(w) for w in words], ends).tolist()


def test_a_transducer_gives_each_term_its_place_and_knows_no_other():
    draw = random.Random(3)
    terms = sorted({"".join(draw.choices("abcé漢", k=draw.randint(1, 7))).encode() for _ in range(3000)} | {b"\xff" * 5000})
    automaton = Transducer.from_bytes(Transducer.build(terms).to_bytes())
    assert ordinals(automaton, terms) == list(range(len(terms)))
    others = [t[:-1] for t in terms if t[:-1] not in set(terms)] + [t + b"x" for t in terms]
    assert set(ordinals(automaton, others)) == {-1}
    assert ordinals(Transducer.build([]), [b"a", b""]) == [-1, -1]


def test_equal_endings_share_states():
    terms = sorted(a + b"ing the same way" for a in (b"go", b"be", b"do", b"see"))
    assert len(Transducer.build(terms).final) < 25


def shares(counts, kept):
    total = sum(counts[t] for t in kept)
    return [1 + 10**9 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept]


def expected(rows, min_documents):
    counts, documents = {}, {}
    for lang, source, text in rows:
        terms = [t.translate(LOWER) for t in TERM.findall(text or "")]
        counts.setdefault((lang or "", source or ""), Counter()).update(terms)
        documents.setdefault(lang or "", Counter()).update(set(terms))
    found = set()
    for lang, source in counts:
        kept = sorted((t for t, n in documents[lang].items() if n >= min_documents), key=str.encode)
        usual = sum((c for (lg, _), c in counts.items() if lg == lang), Counter())
        own = shares(counts[lang, source], kept)

        def apart(other):
            return [(p - q) ** 2 // (p + q) for p, q in zip(own, other)]

        others = [s for lg, s in counts if lg == lang and s != source]
        ranked = {"pair": [(s, sum(apart(shares(counts[lang, s], kept)))) for s in others]}
        whole = shares(usual, kept)
        more = [counts[lang, source][t] > 0 and p > q for t, p, q in zip(kept, own, whole)]
        ranked["term"] = [(t, f) for t, f, m in zip(kept, apart(whole), more) if m]
        for part, items in ranked.items():
            items.sort(key=lambda item: (-item[1], item[0].encode()))
            places = items if part == "pair" else items[:10]
            found |= {(lang, source, part, item, value, at) for at, (item, value) in enumerate(places, 1)}
    return found


def corpus():
    draw = random.Random(5)
    words = [f"{a}{b}" for a in "Über it Zebra café the ab".split() for b in ("", "s", "ING", "漢")]
    rows = [
        (lang, source, " ".join(draw.choices(words[: 8 + 4 * i], k=draw.randint(0, 40))))
        for lang in ("en", "de", None)
        for i, source in enumerate(["web", "books", "", None, "ünï"])
        for _ in range(6)
    ]
    return [*rows, ("en", "silent", None), ("fr", "a", "rare words"), ("fr", "b", ""), ("", "web", "the 12 the_the\0the")]


@pytest.mark.parametrize("terms, held", [(500_000, 64 << 20), (7, 1)])
def test_sources_compare_as_by_hand_however_the_vocabulary_is_cut(spark, monkeypatch, terms, held):
    monkeypatch.setattr(source_audit.transducers, "__defaults__", (terms,))
    monkeypatch.setattr(source_audit, "PASS_BYTES", held)
    monkeypatch.setattr(source_audit, "COMPARED_TERMS", terms)
    rows = corpus()
    docs = spark.createDataFrame(rows, "lang string, source string, text string").repartition(3)
    got = source_audit.divergence(docs, "text", "lang", "source", min_documents=4).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == expected(rows, 4)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "lang string, source string, text string")
    assert source_audit.divergence(docs, "text", "lang", "source").collect() == []
