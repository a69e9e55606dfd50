"""From raw documents to token ids: the corpus preparation pipeline.

``STAGES`` lists the steps in order.  Each takes the session, the documents
that the step before it kept and the folder of the input tables, and returns
documents with the same columns; the last returns token ids.  :func:`run`
stores every step's result and continues from the stored copy, so a lost
executor costs one step's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm import bpe, credentials, decontamination, quality_rules, simhash
from recordflow.llm.jobs import MAX_BITS, SHINGLE_WORDS, tokenizer_file
from recordflow.llm.names import unused
from recordflow.session import table, work_dir


def passing_quality_rules(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source."""
    (quality,) = unused(docs, "_quality")
    return quality_rules.judged(docs, "text", "lang", "source", quality).where(f"{quality}.kept").drop(quality)


def one_of_each_group(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each near-duplicate group; repeated rows count as duplicates too."""
    key, kept = unused(docs, "_key", "_kept")
    keyed = docs.withColumn(key, F.struct("doc_id", F.xxhash64("text").alias("text")))
    groups = simhash.near_duplicates(keyed, key, "text", SHINGLE_WORDS, MAX_BITS)
    first = groups.where(F.col(key).eqNullSafe(F.col("component"))).select(F.col(key).alias(kept))
    return keyed.join(first, F.col(key) == F.col(kept), "left_semi").dropDuplicates([key]).drop(key)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    (items,) = unused(docs, "_items")
    searched = decontamination.with_contained_items(docs, "text", table(spark, base, "benchmark"), "item_id", "text", items)
    return searched.where(F.size(items) == 0).drop(items)


def live_secrets_masked(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents, with secrets masked unless they are widely copied examples."""
    (secrets,) = unused(docs, "_secrets")
    found = credentials.with_secrets(docs, "text", "source", "doc_id", secrets)
    hidden = F.coalesce(F.size(f"{secrets}.live"), F.lit(0)) > 0
    clean = found.withColumn("text", credentials.masked("text", secrets))
    n_chars = F.when(hidden, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))
    return clean.withColumn("n_chars", n_chars).drop(secrets)


def token_ids(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Each document's token ids, packed as little-endian 32-bit integers, and whether they decode to its text."""
    file = tokenizer_file("byte_bpe_50k.json")
    encoded = docs.select("doc_id", "lang", "source", "text", bpe.encoder(file)("text").alias("token_ids"))
    checked = encoded.withColumn("lossless", bpe.decoder(file)("token_ids") == F.coalesce("text", F.lit("")))
    return checked.select("doc_id", "lang", "source", F.expr("octet_length(token_ids) div 4").alias("n_tokens"), "token_ids", "lossless")


STAGES = [
    ("quality rules", passing_quality_rules),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", free_of_benchmarks),
    ("secret scans", live_secrets_masked),
    ("token ids", token_ids),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in folder ``base`` and return the stored token ids."""
    out = work_dir(spark, "corpus")
    docs = table(spark, base, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{out}/stage-{number}"
        stage(spark, docs, base).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
