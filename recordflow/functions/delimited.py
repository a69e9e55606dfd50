"""Column expressions that render delimited records in five CSV dialects.

Records are built from column expressions and written as text, because Spark's
CSV writer escapes with backslashes, trims spaces and cannot leave fields
unquoted-but-escaped as the MYSQL dialect wants.

Quoting rule of the DEFAULT, EXCEL, RFC4180 and TDF dialects: a non-null field
is enclosed in double quotes, inner quotes doubled, when it is empty, holds the
delimiter, a double quote, CR or LF, starts with a character at or below '#',
or ends with one at or below space.  MYSQL never quotes; it puts a backslash
before backslash and tab (the delimiter) and writes LF and CR as ``\\n`` and
``\\r``.  Null is an empty field in every dialect.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, TimestampNTZType, TimestampType


@dataclass(frozen=True)
class Dialect:
    name: str
    delimiter: str
    quoted: bool
    record_end: str


# The five dialects: delimiter, quoting or escaping, and record end.
DIALECTS = {
    "DEFAULT": Dialect("DEFAULT", ",", True, "\r\n"),
    "EXCEL": Dialect("EXCEL", ",", True, "\r\n"),
    "MYSQL": Dialect("MYSQL", "\t", False, "\n"),
    "RFC4180": Dialect("RFC4180", ",", True, "\r\n"),
    "TDF": Dialect("TDF", "\t", True, "\r\n"),
}

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def dialect(name: str) -> Dialect:
    """The dialect named ``name`` (any case); unknown names raise ``ValueError``."""
    key = name.strip().upper()
    if key not in DIALECTS:
        raise ValueError(f"unknown dialect: {name!r}")
    return DIALECTS[key]


def plain_decimal(value: Column) -> Column:
    """A double in plain decimal with the fewest digits that read back exactly.

    Spark's text form is already shortest; where it uses scientific notation,
    the point is moved within the text, so no digit is lost at any magnitude.
    """
    text = value.cast("string")
    sign = F.regexp_extract(text, "^-?", 0)
    digits = F.regexp_replace(F.regexp_replace(F.regexp_extract(text, "^-?([0-9.]+)E", 1), "\\.", ""), "(?<=.)0+$", "")
    exponent = F.regexp_extract(text, "E(-?[0-9]+)$", 1).try_cast("int")
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    whole = F.rpad(F.substring(digits, F.lit(1), exponent + 1), exponent + 1, F.lit("0"))
    rest = F.substring(digits, exponent + 2, F.length(digits))
    large = F.concat(sign, whole, F.lit("."), F.when(rest == "", "0").otherwise(rest))
    return F.when(~text.contains("E"), text).when(exponent < 0, small).otherwise(large)


def field_text(col: str, data_type, timestamp_format: str = TIMESTAMP_FORMAT) -> Column:
    """The exported text of a column's value (null stays null)."""
    c = F.col(col)
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        return F.date_format(c, timestamp_format)
    if isinstance(data_type, (DoubleType, FloatType)):
        return plain_decimal(c)
    return c.cast("string")


def quote_field(text: Column, delimiter: str) -> Column:
    """Quote a field by the rule of the quoting dialects; null becomes empty."""
    needs = (
        (text == "")
        | text.contains(delimiter)
        | text.contains('"')
        | text.contains("\r")
        | text.contains("\n")
        | (F.substring(text, 1, 1) <= F.lit("#"))
        | (F.substring(text, -1, 1) <= F.lit(" "))
    )
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.isNull(), F.lit("")).when(needs, quoted).otherwise(text)


def escape_field(text: Column) -> Column:
    """Escape a field for MYSQL: backslash, tab, LF and CR; null becomes empty."""
    out = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    out = F.replace(out, F.lit("\t"), F.lit("\\\t"))
    out = F.replace(out, F.lit("\n"), F.lit("\\n"))
    out = F.replace(out, F.lit("\r"), F.lit("\\r"))
    return F.coalesce(out, F.lit(""))


def record(texts: list[Column], d: Dialect) -> Column:
    """One record, without its end, from the fields' texts."""
    fields = [quote_field(t, d.delimiter) if d.quoted else escape_field(t) for t in texts]
    return F.concat_ws(d.delimiter, *fields)


def quoted_fields(line: Column, delimiter: str) -> Column:
    """Split a record of a quoting dialect into fields; an unquoted empty field is null, a quoted one ''.

    Text outside of quotes after a quoted field fails the job.
    """
    field = f'("(?:[^"]++|"")*+"|[^"{delimiter}][^{delimiter}]*+|){delimiter}'
    raw = F.regexp_extract_all(F.concat(line, F.lit(delimiter)), F.lit(field), F.lit(1))
    broken = F.raise_error(F.concat(F.lit("malformed record: "), line)).cast("array<string>")
    fields = F.when(F.array_join(raw, delimiter) == line, raw).otherwise(broken)

    def unquote(text):
        inner = F.replace(F.substring(text, F.lit(2), F.length(text) - 2), F.lit('""'), F.lit('"'))
        return F.when(F.startswith(text, F.lit('"')), inner).when(text != "", text)

    return F.transform(fields, unquote)


def mysql_fields(line: Column) -> Column:
    """Split a MYSQL record into fields with escapes undone; empty fields are null.

    A tab ends a field unless a backslash escapes it.  Within a field, escaped
    backslashes are found first, from the left, and the other escapes are
    undone between them, so no character of the text needs a stand-in.
    """
    fields = F.regexp_extract_all(F.concat(line, F.lit("\t")), F.lit("(?s)((?:[^\\\\\t]++|\\\\.)*+)\t"), F.lit(1))

    def between_backslashes(piece):
        for escaped, plain in (("\\n", "\n"), ("\\r", "\r"), ("\\\t", "\t")):
            piece = F.replace(piece, F.lit(escaped), F.lit(plain))
        return piece

    def unescape(field):
        pieces = F.transform(F.split(field, "\\\\\\\\", -1), between_backslashes)
        return F.when(field != "", F.array_join(pieces, "\\"))

    return F.transform(fields, unescape)


# Null as the CSV library's MYSQL format prints it.
MYSQL_NULL = "\\N"


def _printer_quoted(text: Column, delimiter: str, first: bool) -> Column:
    """A field as the CSV library's minimal-quoting printer writes it.

    Differences from :func:`quote_field`: an empty field is quoted only when
    it starts the record; the first field is also quoted when its first
    character is not an ASCII letter or digit; null is written as nothing.
    """
    head = F.substring(text, 1, 1)
    needs = (
        text.contains(delimiter)
        | text.contains('"')
        | text.contains("\r")
        | text.contains("\n")
        | (head <= F.lit("#"))
        | (F.substring(text, -1, 1) <= F.lit(" "))
    )
    if first:
        needs = (text == "") | ~head.rlike("^[0-9A-Za-z]$") | needs
    else:
        needs = (text != "") & needs
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.isNull(), F.lit("")).when(needs, quoted).otherwise(text)


def printer_record(texts: list[Column], d: Dialect) -> Column:
    """One record exactly as the CSV library (version 1.2) prints it, without its end."""
    if d.quoted:
        fields = [_printer_quoted(t, d.delimiter, i == 0) for i, t in enumerate(texts)]
    else:
        fields = [F.when(t.isNull(), F.lit(MYSQL_NULL)).otherwise(escape_field(t)) for t in texts]
    return F.concat_ws(d.delimiter, *fields)
