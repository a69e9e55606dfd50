"""Streaming ingest of landing files into byte-offset lines.

The file rows arrive as a stream; each data file is cut into lines inside the
micro-batch that brings it, and the lines go to Spark's exactly-once file sink.
The checkpoint records which input was taken, so a restart neither skips nor
re-emits a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from recordflow.sources import landing
from recordflow.streaming.common import run_available

LISTING_SCHEMA = "path string, is_dir boolean, size_bytes bigint, modified_at timestamp_ntz, content binary"


def landing_lines(listing: DataFrame, out: str, checkpoint: str) -> None:
    """Write ``path, byte_offset, line`` of every data file in the stream to ``out``."""
    lines = landing.file_lines(landing.data_files(listing)).select("path", "byte_offset", "line")
    run_available(lines.writeStream.format("parquet").option("path", out), checkpoint)
