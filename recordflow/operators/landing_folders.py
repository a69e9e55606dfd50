"""Jobs over whole landing folders: merging their small files, and the history of the values they bring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.operators.text_files import folder_of, read_ordered_lines, write_ordered_lines
from recordflow.session import checkpointed

#: A compacted folder gets at most one file for each started stretch of text of this size.
FILE_BYTES = 128 << 20
REPLACED = "_replaced"


def directory_of(path: str) -> Column:
    """A path column up to its last slash."""
    return F.regexp_extract(path, "(?s)^(.*)/[^/]*$", 1)


def feed_of(path: str) -> Column:
    """A path column up to its first ``/dt=`` folder, or its directory if it has none."""
    return F.when(F.contains(F.col(path), F.lit("/dt=")), F.substring_index(path, "/dt=", 1)).otherwise(directory_of(path))


def compact_folders(lines: DataFrame, out: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Merge the files behind ``lines`` (``path``, ``line_no``, ``line``) into few text files per directory.

    A directory's lines follow each other in order of path and line number.
    Returns ``dir``, ``line_no`` and ``line`` as the new files below ``out`` hold
    them.  Source files stay: once all new files are complete, those that they
    replace are listed in ``<out>/_replaced``, for the owner of the folder to remove.
    """
    sizes = lines.groupBy("path").agg(F.sum(F.octet_length("line") + 1).alias("bytes"))
    earlier = Window.partitionBy("dir").orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("bytes").over(earlier), F.lit(0))
    files = sizes.withColumn("dir", directory_of("path")).withColumn("start", start)
    moves = checkpointed(
        files.select("path", "dir", folder_of("dir").alias("folder"), F.expr(f"start div {int(file_bytes)}").alias("file"))
    )
    write_ordered_lines(lines.join(moves, "path"), f"{out}/files", ["path", "line_no"])
    moves.write.parquet(f"{out}/{REPLACED}")
    directories = moves.select("folder", "dir").distinct()
    return read_ordered_lines(lines.sparkSession, f"{out}/files").join(directories, "folder").select("dir", "line_no", "line")


def value_history(pairs: DataFrame, files: DataFrame) -> DataFrame:
    """Every value that each key of a feed took, with the time it held.

    ``pairs`` has ``path``, ``line_no``, ``key`` and ``value``; ``files`` has
    ``path`` and ``modified_at``.  A key's last line in a file counts.  Equal
    values of consecutive files form one ``version``; the newest has no
    ``valid_to``.  Lines are reduced to one per key and file first, so a window
    holds at most as many rows as its feed has files.
    """
    last = pairs.groupBy("path", "key").agg(F.max_by("value", "line_no").alias("value"))
    dated = last.join(files.select("path", "modified_at"), "path").withColumn("feed", feed_of("path"))
    in_order = Window.partitionBy("feed", "key").orderBy("modified_at", "path")
    changed = (~F.lag("value").over(in_order).eqNullSafe(F.col("value"))).cast("bigint")
    versions = dated.withColumn("changed", changed).withColumn("version", F.sum("changed").over(in_order))
    runs = versions.groupBy("feed", "key", "version").agg(
        F.first("value").alias("value"), F.min("modified_at").alias("valid_from"), F.count("*").alias("n_files")
    )
    until = F.lead("valid_from").over(Window.partitionBy("feed", "key").orderBy("version"))
    return runs.select("feed", "key", "version", "value", "valid_from", until.alias("valid_to"), "n_files")
