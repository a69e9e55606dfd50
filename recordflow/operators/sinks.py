"""File sinks with explicit save modes.

Every writer goes through :func:`save`, which checks the mode before anything
is written and keeps output that an earlier, stopped job left under
``<target>/_temporary`` from being published.  Spark's commit protocol then stages
task output and publishes it only when the job commits, writing ``_SUCCESS``
last.  A target path is assumed to have one writer at a time.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.session import hadoop_fs

SAVE_MODES = {
    "append": "append",
    "overwrite": "overwrite",
    "error": "errorifexists",
    "errorifexists": "errorifexists",
    "ignore": "ignore",
}
CODECS = {"gzip": ".gz", "bzip2": ".bz2", "deflate": ".deflate", "lz4": ".lz4", "snappy": ".snappy"}
SUCCESS = "_SUCCESS"
MARK = "\ufeff"


def check_mode(mode: str) -> str:
    """Spark's name for a save mode; unknown modes raise ``ValueError``."""
    key = mode.strip().lower() if isinstance(mode, str) else mode
    if key not in SAVE_MODES:
        raise ValueError(f"unknown save mode: {mode!r}")
    return SAVE_MODES[key]


def own_staging() -> dict[str, str]:
    """Writer options that give a job a staging area of its own below ``<target>/_temporary``.

    A stopped job may have left finished task output there.  Without these
    options a later append would publish it too; with them the job publishes
    only what it wrote, and Spark clears the whole staging area on commit.
    """
    return {"mapreduce.job.application.attempt.id": str(secrets.randbelow(2**31 - 1) + 1)}


def save(df: DataFrame, path: str, format: str = "parquet", mode: str = "error", partitionBy=None, **options) -> None:
    """Write ``df`` to ``path`` under append, overwrite, error or ignore semantics."""
    spark_mode = check_mode(mode)
    writer = df.write.format(format).mode(spark_mode).options(**own_staging(), **options)
    if partitionBy:
        writer = writer.partitionBy(*([partitionBy] if isinstance(partitionBy, str) else partitionBy))
    writer.save(path)


def keep_mark(line: F.Column, is_first: F.Column) -> F.Column:
    """``line`` as a file has to hold it so that its readers give it back.

    Text readers take U+FEFF at the start of a file for a sign of its encoding and drop it.
    A first line that starts with this character therefore gets another one.
    """
    return F.when(is_first & F.startswith(line, F.lit(MARK)), F.concat(F.lit(MARK), line)).otherwise(line)


def write_lines(df: DataFrame, path: str, col: str = "line", mode: str = "error", **options) -> None:
    """One UTF-8 text line per row, LF-terminated, with no quoting or escaping; see :func:`keep_mark` for the first.

    Each partition becomes one file.
    """
    is_first = F.monotonically_increasing_id() % (1 << 33) == 0  # of its partition
    save(df.select(keep_mark(F.col(col), is_first).alias("value")), path, "text", mode, **options)


def key_value_lines(df: DataFrame, key: str, value: str, sep: str = "\t", name: str = "line") -> DataFrame:
    """``key<sep>value``, a null side left out; no row when both are null."""
    k, v = F.col(key).cast("string"), F.col(value).cast("string")
    return df.where(k.isNotNull() | v.isNotNull()).select(F.concat_ws(sep, k, v).alias(name))


def write_key_values(
    df: DataFrame, path: str, key: str, value: str, sep: str = "\t", mode: str = "error", **options
) -> None:
    """Nullable key/value pairs as text lines; see :func:`key_value_lines`."""
    write_lines(key_value_lines(df, key, value, sep), path, "line", mode, **options)


def write_compressed(df: DataFrame, path: str, col: str = "line", codec: str = "gzip", mode: str = "error") -> None:
    """Text lines compressed with ``codec``; part files carry the codec's extension."""
    name = codec.strip().lower()
    if name not in CODECS:
        raise ValueError(f"unsupported codec: {codec!r}")
    write_lines(df, path, col, mode, compression=name)


def write_quarantine(df: DataFrame, path: str) -> DataFrame:
    """Set rejected rows aside as JSON lines under ``path`` and return them as read back."""
    save(df, path, "json", "append")
    return df.sparkSession.read.schema(df.schema).json(path)


def write_report(report: DataFrame, path: str, mode: str = "error") -> None:
    """Write a grouped report: partition ``i`` becomes the text file of shard ``i``."""
    write_lines(report, path, "line", mode)


def mark_success(df: DataFrame, path: str) -> None:
    """Create the ``_SUCCESS`` marker in ``path``."""
    fs, jpath = hadoop_fs(df.sparkSession, path)
    fs.create(jpath.suffix("/" + SUCCESS), True).close()


def publish(
    df: DataFrame,
    path: str,
    partition_by,
    format: str = "parquet",
    mark_success_file: bool = True,
    **options,
) -> None:
    """Merge a finished job's output into the dataset at ``path``.

    Partitions present in ``df`` are replaced, all others are kept; the
    marker is written after the data unless switched off.  A failed job
    changes nothing, because Spark publishes only at job commit.
    """
    cols = [partition_by] if isinstance(partition_by, str) else list(partition_by)
    (
        df.write.format(format)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**options)
        .partitionBy(*cols)
        .save(path)
    )
    if mark_success_file:
        mark_success(df, path)


def has_success_marker(df: DataFrame, path: str) -> bool:
    """True when ``path`` holds a ``_SUCCESS`` marker, i.e. a committed job wrote it."""
    fs, jpath = hadoop_fs(df.sparkSession, path)
    return bool(fs.exists(jpath.suffix("/" + SUCCESS)))


def restartable_write(df: DataFrame, path: str, write) -> bool:
    """Run ``write(df, path)`` so that a stop part-way and a restart give one run's output.

    A target with a success marker holds a committed run, which is reused
    (returns False).  Otherwise the whole output is redone with
    overwrite, which clears what a stopped run left; Spark's commit protocol keeps
    task output out of the target until the job commits and writes the
    marker last, so readers never see partial or doubled output.
    """
    if has_success_marker(df, path):
        return False
    write(df, path)
    return True


def spread_by_partition(df: DataFrame, cols) -> DataFrame:
    """Cluster rows by output partition for writing, without letting a hot partition become one task.

    Uses Spark's ``rebalance`` hint: rows are shuffled by the partition
    columns, and adaptive execution splits partitions that turn out skewed
    into several tasks and merges small ones, so each output partition gets
    few files and none is written by a single overloaded task.
    """
    cols = [cols] if isinstance(cols, str) else list(cols)
    return df.hint("rebalance", *cols)


def with_folders(df: DataFrame, cols) -> tuple[DataFrame, list[str]]:
    """Add a folder-name column for each partition column; also returns their names.

    Partition folders cannot tell an empty text from null.  The added columns
    can: a value ``v`` becomes ``is-v``, null becomes ``null``.  Characters that
    paths escape are written as ``~`` and their code, so a folder is called
    exactly what its column says.  The columns themselves stay data and keep
    their exact values.
    """

    def folder(c: str):
        plain = F.translate(F.url_encode(F.col(c).cast("string")), "%*", "~!")
        return F.coalesce(F.concat(F.lit("is-"), plain), F.lit("null"))

    names = {f"{c}_folder": folder(c) for c in cols}
    return df.withColumns(names), [*names]
