"""Complete jobs over the ``documents``, ``pages``, ``benchmark`` and ``labels`` tables in folder ``base``.

Each job applies one operator to its whole table and returns a row per input
row, with digests instead of long texts where those suffice to compare runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm import (
    bpe,
    credentials,
    decontamination,
    html_text,
    manifest,
    quality_model,
    quality_rules,
    sharding,
    simhash,
    source_audit,
    token_files,
    toxicity,
    warc,
)
from recordflow.session import table, work_dir

SHARDS = 40
SHINGLE_WORDS, MAX_BITS = 4, 4
END_OF_TEXT = 2
TOXIC_FROM, GOOD_FROM = 0.3, 0.5


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, base: str) -> DataFrame:
    """The document table."""
    return table(spark, base, "documents")


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept from training, by a hash of its number."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def _examples(spark: SparkSession, base: str, label: str, held_out: Column, most: int) -> DataFrame:
    """Texts and labels of at most about ``most`` documents outside the held-out fold.

    The labels are drawn first, by a hash of the document number.  That table is
    bounded, so it goes to the documents and no text is shuffled.
    """
    labels = table(spark, base, "labels").select("doc_id", label).where(F.col(label).isNotNull())
    share = min(1.0, most / max(1, labels.count()))
    drawn = labels.where(F.expr(f"pmod(xxhash64(doc_id), 1000000) < {share * 1e6}"))
    texts = documents(spark, base).where(~held_out).select("doc_id", "text")
    return texts.join(F.broadcast(drawn), "doc_id").select("text", label)


def bpe_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Every text encoded to token ids and decoded again: token count and digests of both."""
    file = tokenizer_file("byte_bpe_50k.json")
    encoded = documents(spark, base).select("doc_id", bpe.encoder(file)("text").alias("ids"))
    both = encoded.withColumn("decoded", bpe.decoder(file)("ids"))
    return both.select(
        "doc_id",
        F.expr("cast(octet_length(ids) div 4 as bigint)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def shuffled_shards(spark: SparkSession, base: str) -> DataFrame:
    """All documents shuffled into forty shards whose row counts differ by one at most."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    sized = documents(spark, base).select(
        "doc_id", (F.octet_length(text) + 16).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = sharding.assign_shards(sized, ["doc_id", "text_crc32", "size"], SHARDS)
    rest = {"law": F.lit("rows"), "grown_shard": F.lit(None).cast("int")}
    return placed.withColumns(rest).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """A toxicity score for every document, learned from three quarters of the labels."""
    held_out = _held_out(4, 2)
    examples = _examples(spark, base, "toxic", held_out, toxicity.MAX_EXAMPLES)
    model = toxicity.fit(examples, "text", "toxic")
    scored = documents(spark, base).select("doc_id", held_out.alias("held_out"), toxicity.scorer(model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Each document that contains a benchmark item, with the item and how much of it."""
    docs = documents(spark, base).select("doc_id", "text")
    searched = decontamination.with_contained_items(docs, "text", table(spark, base, "benchmark"), "item_id", "text")
    found = searched.select("doc_id", F.explode("found").alias("found"))
    return found.select("doc_id", F.col("found.item").alias("item_id"), "found.containment")


def token_dataset(spark: SparkSession, base: str) -> DataFrame:
    """All documents' token ids written as Parquet list columns; position, count and checksum as read back."""
    out = work_dir(spark, "tokens")
    token_files.write_tokens(
        documents(spark, base), out, "doc_id", "text", tokenizer_file("word_bpe_49k.json"), END_OF_TEXT
    )
    stored = token_files.read_tokens(spark, out)
    crc = token_files.crc32_of_tokens()
    return stored.select(
        F.col("key").alias("doc_id"), "start", F.col("n_tokens").cast("bigint"), crc("tokens").alias("ids_crc32")
    )


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The article text of every web page."""
    pages = html_text.main_texts(table(spark, base, "pages"), "url", "html")
    return pages.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Every document's SimHash fingerprint and the first document of its near-duplicate group."""
    groups = simhash.near_duplicates(documents(spark, base), "doc_id", "text", SHINGLE_WORDS, MAX_BITS)
    return groups.select("doc_id", simhash.hex_of("fp").alias("fingerprint"), F.col("component").alias("component_id"))


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Counts behind the quality rules and whether each document passes those of its language and source."""
    judged = quality_rules.judged(documents(spark, base), "text", "lang", "source")
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select("doc_id", *(f"quality.{c}" for c in counts))


def secret_spans(spark: SparkSession, base: str) -> DataFrame:
    """Where secrets lie in every document, and how many of them look live rather than copied."""
    found = credentials.with_secrets(documents(spark, base), "text", "source", "doc_id")
    spans = F.coalesce("secrets.spans", F.expr("array()"))

    def listed(chosen: Column) -> Column:
        return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")

    base_spans = F.filter(spans, lambda s: s["kind"].isin(*credentials.BASE_KINDS))
    return found.select(
        "doc_id",
        *(counted(kind).alias(f"n_{kind}") for kind in credentials.BASE_KINDS),
        F.sha2(listed(base_spans), 256).alias("base_sha256"),
        listed(spans).alias("spans"),
        F.size(F.filter(spans, lambda s: ~s["copied"])).cast("bigint").alias("n_live"),
    )


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """A quality score for every document, learned from two thirds of the labels."""
    held_out = _held_out(3, 1)
    examples = _examples(spark, base, "quality", held_out, quality_model.MAX_EXAMPLES)
    model = quality_model.fit(documents(spark, base), "text", examples, "quality")
    scorer = quality_model.scorer(model)
    scored = documents(spark, base).select("doc_id", held_out.alias("held_out"), scorer("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def source_divergence(spark: SparkSession, base: str) -> DataFrame:
    """How far the sources of each language lie apart in their words, and the words that set each apart."""
    return source_audit.divergence(documents(spark, base), "text", "lang", "source")


def web_archive(spark: SparkSession, base: str) -> DataFrame:
    """All pages written to WARC files, equal ones once; a row for each record as read back."""
    out = work_dir(spark, "web-archive")
    warc.write_warc(table(spark, base, "pages"), out, "page_id", "url", "html")
    records = warc.read_warc(spark, out)
    return records.select(
        F.col("key").cast("bigint").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("bigint").alias("refers_to"),
        "intact",
    )


def dataset_manifest(spark: SparkSession, base: str) -> DataFrame:
    """A Merkle tree over all documents, and for each whether it still leads to the root.

    Half of the documents are checked with their line feeds deleted, as a change
    that the tree has to show wherever there was one.
    """
    described = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    text = F.when(changed, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    leaves = documents(spark, base).select(
        "doc_id",
        "source",
        manifest.row_digest(*described, F.col("text")).alias("leaf"),
        manifest.row_digest(*described, text).alias("seen"),
    )
    proved = manifest.with_proofs(leaves, "source", "doc_id", "leaf")
    proved = proved.withColumn("folded_root", manifest.folded("seen", "proof"))
    return proved.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(manifest.siblings("proof").cast("binary"), 256).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
