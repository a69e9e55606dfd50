"""Every corpus job and pipeline stage over tables with nulls, empty and long texts, repeated rows and clashing columns."""

from __future__ import annotations

import pytest

import corpus_pipeline
from recordflow.llm import jobs

#: Names that the operators use for columns of their own; the values must come through unchanged.
CLASHING = [
    "_quality", "_key", "_secrets", "_counts", "_limit", "_id", "_found", "_at", "_part", "_start", "_row", "_site",
    "fp", "component", "first", "counts", "id", "ids", "found", "label", "toxic", "quality", "host", "shard", "size",
]
STORY = " ".join(f"word{i} was followed by day{i * i}." for i in range(60))
LEAK = " ".join(f"question{i} asks what{i * 7} means" for i in range(12))
TEXTS = {
    1: STORY, 2: STORY, 3: None, 4: "", 5: " \n ", 6: "short",
    7: "A tale with a key that is made up for this test: password=hunter2hunter2 and then nothing else of any note.",
    8: "Before the exam. " + LEAK + " After the exam.",
    9: " ".join(f"long{i}" for i in range(200_000)),
    None: "A text without a number that is long enough to pass all of the rules for good texts.",
}
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
JOBS = [
    jobs.bpe_round_trip, jobs.shuffled_shards, jobs.toxicity_scores, jobs.token_dataset, jobs.near_duplicate_groups,
    jobs.quality_verdicts, jobs.secret_spans, jobs.quality_scores, jobs.dataset_manifest,
]


def _write(spark, base, rows, pages):
    def clashing(data, schema):
        extra = ", ".join(f"`{c}` string" for c in CLASHING)
        return spark.createDataFrame([(*r, *CLASHING) for r in data], f"{schema}, {extra}").coalesce(1)

    clashing(rows, DOCUMENTS).write.parquet(f"{base}/documents.parquet")
    clashing(pages, "page_id long, url string, html string").write.parquet(f"{base}/pages.parquet")
    items, labels = [(1, LEAK), (2, None), (None, "")], [(1, 1, 0), (2, None, None), (7, 0, 1), (99, 1, 1)]
    known = spark.createDataFrame(items if rows else [], "item_id long, text string")
    known.write.parquet(f"{base}/benchmark.parquet")
    spark.createDataFrame(labels if rows else [], "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")


@pytest.fixture(scope="module")
def odd(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("odd"))
    rows = [(i, t, None if i == 7 else "en", "web", None if t is None else len(t)) for i, t in TEXTS.items()]
    pages = [(1, "https://a.example/1", "<p>One</p>"), (1, "https://a.example/1", "<p>One</p>"), (None, None, None), (3, "x", "")]
    _write(spark, base, [*rows, rows[0]], pages)
    return base


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("empty"))
    _write(spark, base, [], [])
    return base


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_a_row_for_every_document(spark, odd, empty, job):
    got = [r.doc_id for r in job(spark, odd).collect()]
    assert sorted(got, key=str) == sorted([*TEXTS, 1], key=str)
    assert job(spark, empty).collect() == []


def test_archive_and_sources(spark, odd, empty):
    archived = sorted((r.page_id or 0, r.record_type, r.refers_to, r.intact) for r in jobs.web_archive(spark, odd).collect())
    assert archived == [(0, "revisit", 3, True), (1, "response", None, True), (1, "response", None, True), (3, "response", None, True)]
    pairs = [(r.lang, r.source, r.item) for r in jobs.source_divergence(spark, odd).collect() if r.part == "pair"]
    assert pairs == []  # every language of these rows has one source
    assert jobs.web_archive(spark, empty).collect() == jobs.source_divergence(spark, empty).collect() == []


def test_pages_and_leaks(spark, odd, empty):
    assert sorted((r.page_id or 0, r.text) for r in jobs.page_texts(spark, odd).collect()) == [(0, ""), (1, "One"), (1, "One"), (3, "")]
    assert [(r.doc_id, r.item_id) for r in jobs.benchmark_leaks(spark, odd).collect()] == [(8, 1)]
    assert jobs.page_texts(spark, empty).collect() == jobs.benchmark_leaks(spark, empty).collect() == []


def test_pipeline_stages_keep_clean_documents_and_their_columns(spark, odd, empty):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, odd)
        assert after.dtypes == docs.dtypes
        docs = after.checkpoint()
        rows = docs.collect()
        assert all(r[c] == c for r in rows for c in CLASHING)
        kept.append(sorted((r.doc_id or 0) for r in rows))
    assert kept == [[0, 1, 1, 2, 7, 8, 9], [0, 1, 7, 8, 9], [0, 1, 7, 9], [0, 1, 7, 9]]
    texts = {r.doc_id: (r.text, r.n_chars) for r in rows}
    masked = TEXTS[7].replace("password=hunter2hunter2", "[secret]")
    assert texts == {i: (TEXTS[i], len(TEXTS[i])) for i in (None, 1, 9)} | {7: (masked, len(masked))}
    assert all(r.lossless for r in corpus_pipeline.STAGES[-1][1](spark, docs, odd).collect())
    assert corpus_pipeline.run(spark, empty).collect() == []
