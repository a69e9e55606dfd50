"""Web archives in the WARC format: one gzip member per record, written and read in parallel.

Pages whose payload equals that of another page are stored as revisits, which
name the record that holds it.  The reader goes through a file once from front to back: it inflates the
members in small steps, frames records by their content length and
verifies their digests, so memory grows neither with files nor with records.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.lookups import broadcast_if_small
from recordflow.operators.sinks import mark_success
from recordflow.session import checkpointed, hadoop_fs
from recordflow.tasks import ship_by_value

ship_by_value(__name__)

STEP = 1 << 20
EXTENSION = ".warc.gz"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = (
    "key string, record_type string, url string, payload_digest string, payload_bytes bigint, refers_to string, "
    "intact boolean"
)


def digest_text(sha1: bytes) -> str:
    """A SHA-1 digest as archives write it."""
    return base64.b32encode(sha1).decode()


def record_id(key: str | None) -> str:
    """The URI of the record for ``key``; a hyphen stands for null."""
    return f"<urn:record:{'-' if key is None else quote(key, safe='').replace('-', '%2D')}>"


def key_of(uri: str | None) -> str | None:
    """The key that :func:`record_id` put into ``uri``; other URIs are returned as they are."""
    if uri is None or not uri.startswith("<urn:record:"):
        return uri and uri.strip("<>")
    name = uri[len("<urn:record:") : -1]
    return None if name == "-" else unquote(name)


def record(headers: dict[str, str | None], block: bytes) -> bytes:
    """One record as a gzip member of its own; headers without a value are left out."""
    fields = {k: v for k, v in headers.items() if v is not None} | {"Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    member = zlib.compressobj(wbits=31)
    return member.compress(head.encode() + block + b"\r\n\r\n") + member.flush()


def page_record(key: str | None, url: str | None, payload: bytes, date: str, original: str | None, is_revisit: bool) -> bytes:
    """A response record with ``payload``, or a revisit that names the record of ``original`` instead."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if is_revisit else http + payload
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": record_id(key),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Refers-To": record_id(original) if is_revisit else None,
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Payload-Digest": "sha1:" + digest_text(hashlib.sha1(payload).digest()),
        "WARC-Block-Digest": "sha1:" + digest_text(hashlib.sha1(block).digest()),
        "Content-Type": "application/http; msgtype=response",
    }
    return record(headers, block)


def _write_pages(folder: str, date: str):
    """Task function: one archive file for the task's pages, under a name that no other attempt uses."""

    def run(batches):
        from pyarrow.fs import FileSystem

        store, top = FileSystem.from_uri(folder)
        name, out, records = uuid.uuid4().hex, None, 0
        for batch in batches:
            for i in range(len(batch)):
                if out is None:
                    store.create_dir(top)
                    out = store.open_output_stream(f"{top}/{name}", compression=None)
                    info = {"WARC-Type": "warcinfo", "WARC-Record-ID": f"<{uuid.UUID(name).urn}>", "WARC-Date": date}
                    out.write(record(info | {"Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n"))
                out.write(page_record(*(batch.column(c)[i].as_py() for c in ("key", "url", "payload")), date,
                                      *(batch.column(c)[i].as_py() for c in ("original", "is_revisit"))))
                records += 1
        if out is not None:
            out.close()
            part = TaskContext.get().partitionId()
            yield pa.RecordBatch.from_pydict({"part": [part], "name": [name], "records": [records]})

    return run


def with_original(pages: DataFrame, key: str, payload: str | Column, min_bytes: int = 0) -> DataFrame:
    """Add ``original``, the smallest ``key`` of the pages with an equal payload, and ``is_revisit``, whether that is another page.

    Payloads of fewer than ``min_bytes`` bytes are compared with none.  Only
    digests that occur twice or more are joined back to the pages.
    """
    digest = F.sha1(payload)
    large = pages.where(F.octet_length(payload) >= min_bytes).select(digest.alias("digest"), F.col(key).alias("original"))
    copied = large.groupBy("digest").agg(F.min("original").alias("original"), F.count("*").alias("n")).where("n > 1")
    lookup = broadcast_if_small(checkpointed(copied.where("original is not null").drop("n")))
    same = (digest == F.col("digest")) & (F.octet_length(payload) >= min_bytes)
    is_revisit = F.col("original").isNotNull() & ~F.col(key).eqNullSafe(F.col("original"))
    return pages.join(lookup, same, "left").drop("digest").withColumn("is_revisit", is_revisit)


def write_warc(pages: DataFrame, path: str, key: str, url: str, payload: str, min_bytes: int = 0) -> None:
    """Write a record for each of ``pages`` to new archive files in ``path``, one file per partition.

    Of the pages with equal payloads of at least ``min_bytes`` bytes, the one
    with the smallest ``key`` is a response and the others are revisits of it.  Null payloads are empty;
    null keys and URLs stay null.  Text is written in UTF-8.  ``path`` is a folder that tasks can open through
    pyarrow.  Files get their final names once all are complete, so stopped and repeated tasks leave none behind
    that a reader would take for a part of the archive.
    """
    spark = pages.sparkSession
    named = pages.select(
        F.col(key).alias("key"), F.col(url).alias("url"), F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("payload")
    )
    rows = with_original(named, "key", "payload", min_bytes)
    rows = rows.withColumns({c: F.col(c).cast("string") for c in ("key", "original", "url")})
    fs, jpath = hadoop_fs(spark, path)
    fs.mkdirs(jpath)
    root = fs.makeQualified(jpath).toString().replace("file:/", "file:///", 1).replace("file://///", "file:///", 1)
    staging = f"_writing-{uuid.uuid4().hex}"
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    files = rows.mapInArrow(_write_pages(f"{root}/{staging}", date), "part bigint, name string, records bigint").collect()
    for f in files:  # one row per file
        fs.rename(jpath.suffix(f"/{staging}/{f.name}"), jpath.suffix(f"/part-{f.part:05d}-{f.name}{EXTENSION}"))
    fs.delete(jpath.suffix(f"/{staging}"), True)
    mark_success(pages, path)


class Inflated:
    """The content of a gzip file, member after member, inflated in steps of at most ``STEP`` bytes."""

    def __init__(self, source):
        self.source, self.member, self.ready = source, None, b""

    def more(self) -> bool:
        """Inflate another step; false at the end of the file.  A file that ends within a member is an error."""
        while True:
            if self.member is None or self.member.eof:
                data = (self.member.unused_data if self.member else b"") or self.source.read(STEP)
                if not data:
                    return False
                self.member = zlib.decompressobj(31)
            else:
                data = self.member.unconsumed_tail or self.source.read(STEP)
            step = self.member.decompress(data, STEP)
            if step:
                self.ready += step
                return True
            if not data and not self.member.eof:
                raise ValueError("the archive ends within a record")

    def until(self, mark: bytes) -> bytes:
        """Everything up to and including ``mark``; nothing at the end of the file."""
        while (at := self.ready.find(mark)) < 0:
            if not self.more():
                if self.ready:
                    raise ValueError("the archive ends within a record")
                return b""
        found, self.ready = self.ready[: at + len(mark)], self.ready[at + len(mark) :]
        return found

    def pieces(self, length: int) -> Iterator[bytes]:
        """The next ``length`` bytes, in pieces."""
        while length:
            if not self.ready and not self.more():
                raise ValueError("the archive ends within a record")
            piece, self.ready = self.ready[:length], self.ready[length:]
            length -= len(piece)
            yield piece


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines) if k}


def read_records(source, payloads: bool = False) -> Iterator[dict]:
    """The records of one archive file, without its own description.

    ``intact`` tells whether the digests that a record names are those of its
    content.  A block's payload is what follows its HTTP header; the length of a
    revisit's payload is the one that this header names.
    """
    content = Inflated(source)
    while head := content.until(b"\r\n\r\n"):
        if not head.startswith(b"WARC/"):
            raise ValueError("a record does not start where the one before it ends")
        fields = _fields(head)
        block, payload, kept, http, size = hashlib.sha1(), hashlib.sha1(), [], b"", 0
        in_http = fields.get("content-type", "").startswith("application/http")
        for piece in content.pieces(int(fields["content-length"])):
            block.update(piece)
            if in_http:
                http += piece
                if (end := http.find(b"\r\n\r\n")) < 0:
                    continue
                http, piece, in_http = http[: end + 4], http[end + 4 :], False
            payload.update(piece)
            size += len(piece)
            if payloads:
                kept.append(piece)
        if b"".join(content.pieces(4)) != b"\r\n\r\n":
            raise ValueError("a record is longer than its content length")
        kind = fields.get("warc-type")
        if kind == "warcinfo":
            continue
        revisit = kind == "revisit"
        named = fields.get("warc-payload-digest", "sha1:" + digest_text(payload.digest())).removeprefix("sha1:")
        whole = fields.get("warc-block-digest", "").removeprefix("sha1:")
        yield {
            "key": key_of(fields.get("warc-record-id")),
            "record_type": kind,
            "url": fields.get("warc-target-uri"),
            "payload_digest": named,
            "payload_bytes": int(_fields(http).get("content-length", size)) if revisit else size,
            "refers_to": key_of(fields.get("warc-refers-to")),
            "intact": (revisit or named == digest_text(payload.digest())) and whole in ("", digest_text(block.digest())),
        } | ({"payload": b"".join(kept)} if payloads else {})


def _read_files(payloads: bool, schema: pa.Schema):
    def run(batches):
        from pyarrow.fs import FileSystem

        for batch in batches:
            for path in batch.column("path").to_pylist():
                store, name = FileSystem.from_uri(path.replace("file:/", "file:///", 1) if path[:7] != "file://" else path)
                rows, size = [], 0
                with store.open_input_stream(name, compression=None) as source:
                    for row in read_records(source, payloads):
                        rows.append(row)
                        size += len(row.get("payload", b""))
                        if len(rows) == 10_000 or size > 16 * STEP:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return run


def read_warc(spark: SparkSession, path: str, payloads: bool = False) -> DataFrame:
    """The records of all archive files in ``path``: the ``RECORDS`` columns, and ``payload`` if wanted.

    A file is read by one task in a single pass.  Digests are upper-case base32
    without the name of their algorithm.  Damaged files fail the job; records
    whose content does not fit their digests are marked as not ``intact``.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    files = spark.read.format("binaryFile").option("pathGlobFilter", f"*{EXTENSION}").load(path).select("path")
    schema = RECORDS + (", payload binary" if payloads else "")
    arrow = to_arrow_schema(spark.createDataFrame([], schema).schema)
    return files.mapInArrow(_read_files(payloads, arrow), schema)
