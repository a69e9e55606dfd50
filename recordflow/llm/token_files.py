"""Token ids as Parquet files made for selective reads.

One row per document holds its key, its number of tokens, where they start and
the ids as a list column.  Ids are dictionary-encoded within row groups of set
size, every page has entries in the column and page indexes, and rows lie in
key order, so a reader can fetch the metadata without any ids, or one
document's ids without the rest of the file.
"""

from __future__ import annotations

import json
import re
import zlib

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.llm.bpe import byte_of_char, packed
from recordflow.llm.texts import by_text
from recordflow.tasks import ship_by_value

ship_by_value(__name__)

ROW_GROUP_BYTES = 64 << 20
PAGE_BYTES = 256 << 10
DOCUMENTS, STARTS = "documents", "starts"
#: End-of-word mark: a byte that no UTF-8 text contains.
WORD_END = b"\xff"
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"


class WordBpe:
    """Encoder for a lower-casing BPE ``tokenizer.json`` with end-of-word tokens.

    White space always ends a word there, so each distinct white-space-free
    run of a text is encoded once and remembered.  Runs of plain Latin
    letters are merged directly from the vocabulary; all others go through
    the tokenizer library, which normalises them.
    """

    REMEMBERED = 500_000

    def __init__(self, packed_file: bytes):
        import regex
        import tiktoken
        from tokenizers import Tokenizer

        file = zlib.decompress(packed_file).decode()
        spec, byte = json.loads(file), byte_of_char()
        self._library = Tokenizer.from_str(file)
        self._library.no_truncation()
        self._library.no_padding()
        added = {t["content"] for t in spec["added_tokens"]}
        ranks = {}
        for token, i in spec["model"]["vocab"].items():
            if token not in added:
                word, end = (token[:-4], WORD_END) if token.endswith("</w>") else (token, b"")
                ranks[bytes(byte[c] for c in word) + end] = i
        self._merge = tiktoken.Encoding(
            "word-bpe", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={}
        )._core_bpe.encode_single_piece
        self._words = regex.compile(WORD_PATTERN)
        self._plain = re.compile("[!-ɏ]*")  # composed Latin letters, unchanged by normalisation
        self._seen: dict[str, bytes] = {}

    def _run(self, run: str) -> bytes:
        if self._plain.fullmatch(run) and "<|" not in run and "İ" not in run:
            ids = [i for w in self._words.findall(run.lower()) for i in self._merge(w.encode() + WORD_END)]
        else:
            ids = self._library.encode(run, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Token ids of ``text`` as little-endian unsigned 32-bit integers."""
        if re.search("[\x1c-\x1f]", text):  # white space to Python, symbols to the tokenizer
            return np.array(self._library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        runs, seen = text.split(), self._seen
        if len(seen) > self.REMEMBERED:
            seen.clear()
        for run in set(runs).difference(seen):
            seen[run] = self._run(run)
        return b"".join(map(seen.__getitem__, runs))


def running_token_lists(path: str, end_id: int | None = None):
    """Column function: a text column to ``ids``, its token ids, and ``before``, the ids of the task's earlier rows.

    ``end_id``, if given, ends each text.  Null and empty texts give no ids but that one.
    """
    file = packed(path)
    end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()

    def start():
        bpe, total = WordBpe(file), 0

        def lists(texts):
            nonlocal total
            ids = [bpe.encode(t or "") + end for t in texts]
            offsets = np.cumsum([0, *(len(i) // 4 for i in ids)])
            before = pa.array(total + offsets[:-1], pa.int64())
            total += int(offsets[-1])
            values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
            return pa.StructArray.from_arrays(
                [before, pa.ListArray.from_arrays(offsets.astype(np.int32), values)], ["before", "ids"]
            )

        return lists

    return by_text(start, "before bigint, ids array<int>")


def write_tokens(
    docs: DataFrame,
    path: str,
    key: str,
    text: str,
    tokenizer: str,
    end_id: int | None = None,
    row_group_bytes: int = ROW_GROUP_BYTES,
    page_bytes: int = PAGE_BYTES,
) -> None:
    """Encode column ``text`` with the file ``tokenizer`` and write the ids below ``path``, in order of ``key``.

    Only the key and the tokens are stored, so other columns may have any
    names.  Each file covers a range of keys (null keys first); equal keys lie
    together in no set order.  An empty table writes files without rows.
    """
    ordered = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).repartitionByRange("key")
    lists = running_token_lists(tokenizer, end_id)
    encoded = ordered.sortWithinPartitions("key").select("key", lists("text").alias("t"))
    stored = encoded.select(
        F.spark_partition_id().alias("part"),
        "key",
        F.col("t.before").alias("before"),
        F.size("t.ids").alias("n_tokens"),
        F.col("t.ids").alias("tokens"),
    )
    (
        stored.write.option("parquet.enable.dictionary", "true")
        .option("parquet.block.size", row_group_bytes)
        .option("parquet.page.size", page_bytes)
        .option("parquet.dictionary.page.size", 1 << 20)
        .parquet(f"{path}/{DOCUMENTS}")
    )
    sizes = docs.sparkSession.read.parquet(f"{path}/{DOCUMENTS}")
    sizes = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_start"))
    starts.coalesce(1).write.parquet(f"{path}/{STARTS}")


def read_metadata(spark: SparkSession, path: str) -> DataFrame:
    """``key``, ``start`` (ids of all rows before it) and ``n_tokens`` of every row; no ids are read."""
    return read_tokens(spark, path).drop("tokens")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``key``, ``start``, ``n_tokens`` and ``tokens`` of every row.

    A filter on ``key`` reads only the pages that may hold it.
    """
    docs = spark.read.parquet(f"{path}/{DOCUMENTS}")
    # One row per file written, so the table is small whatever the input.
    starts = F.broadcast(spark.read.parquet(f"{path}/{STARTS}"))
    start = (F.col("part_start") + F.col("before")).alias("start")
    return docs.join(starts, "part").select("key", start, "n_tokens", "tokens")


def crc32_of_tokens():
    """Column function: unsigned crc32 of an array column's ids as little-endian unsigned 32-bit integers."""

    def crc(lists: pa.Array) -> pa.Array:
        offsets = lists.offsets.to_numpy()
        values = np.ascontiguousarray(lists.values.to_numpy(zero_copy_only=False), "<i4")
        return pa.array([zlib.crc32(values[a:z]) for a, z in zip(offsets, offsets[1:])], pa.int64())

    return F.arrow_udf(crc, "long")
