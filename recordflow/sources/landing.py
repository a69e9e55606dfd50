"""Directory trees of text files as DataFrames.

A *listing* has one row per entry: ``path``, ``is_dir``, ``size_bytes``,
``modified_at`` and the file's bytes in ``content`` (null for directories).
:func:`binary_files` builds one from a real directory with Spark's
``binaryFile`` source; a landing table already has this shape.

Data files are the entries that are neither directories nor empty and have no
path component starting with ``_`` or ``.``: Hadoop's own rule for hidden
files, which leaves out ``_SUCCESS`` markers, ``.crc`` side files and staging
output under ``_temporary``.

Turning a file into lines needs its whole byte string (gzip cannot be read from
the middle, and byte offsets count from the start of the file), so lines are cut
per file inside ``mapInArrow``: each task handles the files of its own
partition, line bounds come from numpy and the lines are sliced from the file
buffer as Arrow arrays, and no file is ever sent to the driver.
"""

from __future__ import annotations

import gzip

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.tasks import ship_by_value

ship_by_value(__name__)

BOM = b"\xef\xbb\xbf"
HIDDEN_COMPONENT = "(^|/)[_.]"
LINE_SCHEMA = "path string, line_no bigint, byte_offset bigint, line string"
#: Lines of a file passed on at a time.
LINES_AT_ONCE = 50_000
PROFILE_SCHEMA = (
    "path string, gzip boolean, bom boolean, n_lf bigint, n_crlf bigint, n_cr bigint, "
    "unterminated boolean, n_lines bigint, valid_utf8 boolean"
)


def binary_files(spark: SparkSession, path: str, recursive: bool = True, names: str = "*") -> DataFrame:
    """A listing of the files under folder ``path`` read with Spark's ``binaryFile`` source.

    Without ``recursive`` only the folder's own files are kept.  Files whose
    name does not match the pattern ``names`` are not opened.  Spark's file
    listing already leaves out names starting with '_' or '.'.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", names).load(path)
    if not recursive:
        from recordflow.session import hadoop_fs

        fs, jpath = hadoop_fs(spark, path)
        folder = fs.makeQualified(jpath).toString().rstrip("/")
        files = files.where(F.regexp_extract("path", "^(.*)/[^/]*$", 1) == F.lit(folder))
    return (
        files.select(
            F.regexp_replace("path", "^file:", "").alias("path"),
            F.lit(False).alias("is_dir"),
            F.col("length").alias("size_bytes"),
            F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
            "content",
        )
    )


def is_data_file() -> F.Column:
    """Condition for a listing row to be a data file (see the module docstring)."""
    return (~F.col("is_dir")) & (F.col("size_bytes") > 0) & (~F.col("path").rlike(HIDDEN_COMPONENT))


def data_files(listing: DataFrame) -> DataFrame:
    """The data files of a listing (see the module docstring)."""
    return listing.where(is_data_file())


def file_inventory(listing: DataFrame) -> DataFrame:
    """``path, name, length, modified_at`` of every data file."""
    return data_files(listing).select(
        "path",
        F.element_at(F.split("path", "/"), -1).alias("name"),
        F.col("size_bytes").alias("length"),
        "modified_at",
    )


def directory_sizes(listing: DataFrame) -> DataFrame:
    """Per directory directly holding data files: file count, bytes and newest file."""
    return (
        data_files(listing)
        .withColumn("dir", F.regexp_extract("path", "^(.*)/[^/]*$", 1))
        .groupBy("dir")
        .agg(
            F.count(F.lit(1)).alias("n_files"),
            F.sum("size_bytes").cast("bigint").alias("total_bytes"),
            F.max("modified_at").alias("newest"),
        )
    )


def stale_staging_files(listing: DataFrame) -> DataFrame:
    """Files under a ``_temporary`` component, with the output folder they belong to."""
    return listing.where(~F.col("is_dir") & F.col("path").rlike("/_temporary(/|$)")).select(
        "path",
        F.regexp_extract("path", "^(.*?)/_temporary(/|$)", 1).alias("output_dir"),
        "size_bytes",
    )


def _decoded(path: str, content: bytes) -> bytes:
    data = bytes(content) if content is not None else b""
    if path.endswith(".gz") and data:
        data = gzip.decompress(data)
    return data


def line_bounds(data: bytes):
    """Line starts, ends and terminator lengths of a byte string.

    LF, CR and CRLF end lines (CR directly followed by LF is one terminator);
    a final line without terminator counts; nothing follows a final
    terminator.  Returned arrays are positions in ``data``.
    """
    n = len(data)
    if n == 0:
        empty = np.zeros(0, dtype=np.int64)
        return empty, empty, empty
    a = np.frombuffer(data, dtype=np.uint8)
    cr = np.flatnonzero(a == 13)
    lf = np.flatnonzero(a == 10)
    nxt = cr + 1
    cr_then_lf = np.zeros(len(cr), dtype=bool)
    inside = nxt < n
    cr_then_lf[inside] = a[nxt[inside]] == 10
    prev = lf - 1
    lf_after_cr = np.zeros(len(lf), dtype=bool)
    has_prev = prev >= 0
    lf_after_cr[has_prev] = a[prev[has_prev]] == 13
    pos = np.concatenate([lf[~lf_after_cr], cr]).astype(np.int64)
    width = np.concatenate(
        [np.ones(int((~lf_after_cr).sum()), dtype=np.int64), np.where(cr_then_lf, 2, 1).astype(np.int64)]
    )
    order = np.argsort(pos, kind="stable")
    pos, width = pos[order], width[order]
    follow = pos + width
    starts = np.concatenate([[0], follow])[: len(pos)].astype(np.int64)
    ends = pos
    last = int(follow[-1]) if len(follow) else 0
    if last < n:
        starts = np.append(starts, last)
        ends = np.append(ends, n)
        width = np.append(width, 0)
    return starts, ends, width


def text_between(data: bytes, first: np.ndarray, last: np.ndarray) -> pa.Array:
    """The texts from ``first`` to ``last`` of ``data``, sliced from its buffer without a Python loop.

    The bounds of texts and of what lies between them tile the buffer, so one
    binary array over those bounds holds every text at an even index.  Bounds are
    64-bit, as a decompressed file may exceed 2 GiB.  Text is validated as
    UTF-8 in one cast; with invalid bytes, each is decoded with replacement characters.
    """
    n = len(first)
    bounds = np.empty(2 * n, dtype=np.int64)
    bounds[0::2], bounds[1::2] = first, last
    if not n:
        return pa.array([], pa.string())
    pieces = pa.Array.from_buffers(pa.large_binary(), 2 * n - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)])
    raw = pieces.take(pa.array(np.arange(0, 2 * n - 1, 2)))
    try:
        return raw.cast(pa.large_string()).cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([b.decode("utf-8", "replace") for b in raw.to_pylist()], pa.string())


def _file_line_batches(path: str, data: bytes):
    """The lines of one file in Arrow batches."""
    starts, ends, _ = line_bounds(data)
    for at in range(0, len(starts), LINES_AT_ONCE):
        first, last = starts[at : at + LINES_AT_ONCE], ends[at : at + LINES_AT_ONCE]
        n, text = len(first), first.copy()
        if at == 0 and data.startswith(BOM):
            text[0] = len(BOM)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([path], pa.string()).take(pa.array(np.zeros(n, dtype=np.int64))),
                pa.array(np.arange(at + 1, at + n + 1, dtype=np.int64)),
                pa.array(first.astype(np.int64)),
                text_between(data, text, last),
            ],
            names=["path", "line_no", "byte_offset", "line"],
        )


def _lines_of_files(batches):
    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content")
        for i, path in enumerate(paths):
            yield from _file_line_batches(path, _decoded(path, contents[i].as_py()))


def file_lines(files: DataFrame) -> DataFrame:
    """``path, line_no, byte_offset, line`` for every line of every file row.

    ``.gz`` paths are decompressed; a leading UTF-8 byte-order mark is not part
    of the first line but is counted by the offsets; text is decoded as UTF-8
    with invalid bytes replaced.  ``line_no`` is 1-based within the file.
    """
    return files.select("path", "content").mapInArrow(_lines_of_files, LINE_SCHEMA)


def _profiles(batches):
    for pdf in batches:
        rows = []
        for path, content in zip(pdf["path"], pdf["content"]):
            data = _decoded(path, content)
            starts, ends, width = line_bounds(data)
            ends_with_term = len(data) > 0 and data[-1:] in (b"\n", b"\r")
            try:
                data.decode("utf-8")
                valid = True
            except UnicodeDecodeError:
                valid = False
            terminators = width[width > 0]
            is_crlf = terminators == 2
            term_byte = np.frombuffer(data, dtype=np.uint8)[ends[width > 0]] if len(terminators) else terminators
            rows.append(
                (
                    path,
                    path.endswith(".gz"),
                    data.startswith(BOM),
                    int(((~is_crlf) & (term_byte == 10)).sum()),
                    int(is_crlf.sum()),
                    int(((~is_crlf) & (term_byte == 13)).sum()),
                    bool(len(data) > 0 and not ends_with_term),
                    int(len(starts)),
                    valid,
                )
            )
        if rows:
            yield pd.DataFrame(
                rows,
                columns=["path", "gzip", "bom", "n_lf", "n_crlf", "n_cr", "unterminated", "n_lines", "valid_utf8"],
            )


def file_profile(files: DataFrame) -> DataFrame:
    """Per file: compression, byte-order mark, terminator counts by kind, line count, UTF-8 validity."""
    return files.select("path", "content").mapInPandas(_profiles, PROFILE_SCHEMA)


def read_text_lines(spark: SparkSession, paths) -> DataFrame:
    """Plain line reading of real files with Spark's text source: ``path, line``.

    Large files are split across tasks.  Hadoop's line reader ends lines at LF,
    CR and CRLF and decompresses by file extension.  Use :func:`file_lines` when
    byte offsets or line numbers are needed.
    """
    return spark.read.text(paths).select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("line"))
