"""Export tables as delimited records and read them back.

Export is a projection: each row becomes one record string, built from
column expressions, so it runs in whole-stage code generation with no
shuffle.  Files are written as text with the dialect's record end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.delimited import DIALECTS, dialect, field_text, mysql_fields, printer_record, quoted_fields, record
from recordflow.operators.sinks import save, write_lines
from recordflow.sources.splits import split_lines, with_sums_before

_NULL_MARK = "null"


def field_texts(df: DataFrame, columns=None, timestamp_format: str | None = None) -> DataFrame:
    """Every column as its exported text, in table order."""
    columns = columns or df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    kwargs = {"timestamp_format": timestamp_format} if timestamp_format else {}
    return df.select(*[field_text(c, types[c], **kwargs).alias(c) for c in columns])


def export_records(
    df: DataFrame, dialect_name: str, keep=(), timestamp_format: str | None = None, exact_printer: bool = False
) -> DataFrame:
    """``record`` per row in the dialect, plus the columns named in ``keep``.

    With ``exact_printer`` the record is byte for byte what the CSV library's
    printer writes (see :func:`recordflow.functions.delimited.printer_record`).
    """
    d = dialect(dialect_name)
    texts = field_texts(df, timestamp_format=timestamp_format)
    build = printer_record if exact_printer else record
    rec = build([F.col(c) for c in texts.columns], d)
    kept = [F.col(k).alias(f"_keep_{k}") for k in keep]
    out = df.select(*kept, *[field_text(c, t).alias(c) for c, t in ((f.name, f.dataType) for f in df.schema.fields)])
    out = out.select(*[F.col(f"_keep_{k}").alias(k) for k in keep], rec.alias("record"))
    return out.withColumn("dialect", F.lit(d.name))


def export_delimited(
    df: DataFrame, path: str, dialect_name: str, mode: str = "error", timestamp_format=None, exact_printer=False
) -> None:
    """Write ``df`` as records of one dialect, no header, records ended by the dialect."""
    d = dialect(dialect_name)
    records = export_records(df, d.name, timestamp_format=timestamp_format, exact_printer=exact_printer).select(
        F.col("record").alias("value")
    )
    write_lines(records, path, "value", mode, lineSep=d.record_end)


def quoted_records(spark: SparkSession, path: str | list[str], record_end: str = "\r\n") -> DataFrame:
    """``path`` of the file and ``record`` for every record of quoted text files, whose fields may hold record ends.

    Files are read in splits.  A record end counts only where an even number of
    quotes precedes it in the file; each split learns from the sums of the splits before it
    whether it starts inside a field.  Only records of several pieces are put together, each by its own group.
    """
    quotes = F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"'), F.lit("")))
    pieces = split_lines(spark, path, record_end).withColumn("odd", quotes % 2 == 1)
    placed = with_sums_before(pieces, opened=F.col("odd").cast("int"), place=F.lit(1))
    whole = (F.col("opened") % 2 == 0) & ~F.col("odd")
    parts = placed.where(~whole).groupBy("path", F.expr("opened div 2")).agg(
        F.sort_array(F.collect_list(F.struct("place", "value"))).alias("parts")
    )
    joined = parts.select("path", F.array_join("parts.value", record_end).alias("record"))
    return placed.where(whole).select("path", F.col("value").alias("record")).union(joined)


def read_delimited(spark: SparkSession, path: str, dialect_name: str, columns: list[str]) -> DataFrame:
    """Parse records written by :func:`export_delimited` into text fields.

    Quoted dialects: quotes removed, doubled quotes undone, an unquoted empty
    field is null and a quoted empty field is ''.  MYSQL: escapes undone, every
    empty field is null.  Files are read in splits, whatever their fields hold.
    """
    d = dialect(dialect_name)
    if d.quoted:
        records = quoted_records(spark, path, d.record_end)
        fields = quoted_fields(F.col("record"), d.delimiter)
    else:
        records = spark.read.text(path, lineSep=d.record_end)
        fields = mysql_fields(F.col("value"))
    return records.select(fields.alias("_f")).select(*[F.col("_f")[i].alias(c) for i, c in enumerate(columns)])


def dialect_names():
    """Names of the five dialects, in their usual order."""
    return list(DIALECTS)


def all_dialect_records(df: DataFrame, keep=(), exact_printer: bool = False, names=None) -> DataFrame:
    """``dialect, record`` in every dialect for each row, from a single pass over ``df``."""
    names = list(names or DIALECTS)
    texts = field_texts(df)
    cols = [F.col(c) for c in texts.columns]
    build = printer_record if exact_printer else record
    kept = [field_text(c, t).alias(c) for c, t in ((f.name, f.dataType) for f in df.schema.fields)]
    staged = df.select(*[F.col(k).alias(f"_keep_{k}") for k in keep], *kept)
    entries = F.array(*[F.struct(F.lit(n).alias("dialect"), build(cols, DIALECTS[n]).alias("record")) for n in names])
    return staged.select(*[F.col(f"_keep_{k}").alias(k) for k in keep], F.inline(entries))


def write_all_dialects(records: DataFrame, path: str, mode: str = "error") -> None:
    """Write ``dialect, record`` rows as one folder per dialect (``dialect=<NAME>``) in one job.

    Each record ends with its dialect's record end: the writer ends lines
    with LF, and CRLF dialects carry the CR at the end of the record.
    """
    ends = F.coalesce(
        *[F.when(F.col("dialect") == n, F.lit(d.record_end[:-1])) for n, d in DIALECTS.items()], F.lit("")
    )
    lines = records.select("dialect", F.concat(F.col("record"), ends).alias("value"))
    save(lines, path, "text", mode, lineSep="\n", partitionBy="dialect")


def read_all_dialects(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """``dialect`` and the text fields of every record that :func:`write_all_dialects` wrote under ``path``.

    Fields are parsed as by :func:`read_delimited`.  Quoted dialects end their records
    alike, so the files of all of them are read and put together in one pass.
    """
    quoted = [d for d in DIALECTS.values() if d.quoted]
    (record_end,) = {d.record_end for d in quoted}
    records = quoted_records(spark, [f"{path}/dialect={d.name}" for d in quoted], record_end)
    named = records.select(F.regexp_extract("path", "^.*/dialect=([^/]+)/", 1).alias("dialect"), "record")
    fields = F.coalesce(
        *[
            F.when(F.col("dialect").isin([d.name for d in quoted if d.delimiter == end]), quoted_fields(F.col("record"), end))
            for end in sorted({d.delimiter for d in quoted})
        ]
    )
    back = named.select("dialect", fields.alias("_f")).select("dialect", *[F.col("_f")[i].alias(c) for i, c in enumerate(columns)])
    for d in DIALECTS.values():
        if not d.quoted:
            plain = read_delimited(spark, f"{path}/dialect={d.name}", d.name, columns)
            back = back.union(plain.select(F.lit(d.name), *columns))
    return back
