"""Customer-table jobs: dedupe, preview, delimited export and text writers."""

import csv
from collections import Counter
import datetime
import glob
import io
import os

import pytest

from recordflow.operators import delimited
from recordflow.operators.sinks import CODECS, key_value_lines, write_compressed, write_key_values
from recordflow.plans import customer_jobs, customer_sql
from tests.conftest import assert_same_rows


@pytest.mark.parametrize(
    "name,sql",
    [
        ("dedupe_remote_rows", customer_sql.DEDUPE_REMOTE_ROWS),
        ("preview", customer_sql.PREVIEW),
        ("write_key_values", customer_sql.WRITE_KEY_VALUES),
        ("write_compressed", customer_sql.WRITE_COMPRESSED),
    ],
)
def test_job_matches_sql(spark, base, name, sql):
    assert_same_rows(getattr(customer_jobs, name)(spark, base), sql, base)


ROWS = [
    ("hello", 'aaa"/aa', 'b,"""""""b'),
    ("", None, " x "),
    ("a\tb", "c\\d", "e\nf"),
    ("-1", "#x", "é"),
]

EXPECTED = {
    "DEFAULT": ['hello,"aaa""/aa","b,""""""""""""""b"', '"",," x "', 'a\tb,c\\d,"e\nf"', '-1,"#x",é'],
    "TDF": ['hello\t"aaa""/aa"\t"b,""""""""""""""b"', '""\t\t" x "', '"a\tb"\tc\\d\t"e\nf"', '-1\t"#x"\té'],
    "MYSQL": ['hello\taaa"/aa\tb,"""""""b', "\t\t x ", "a\\\tb\tc\\\\d\te\\nf", "-1\t#x\té"],
}
EXPECTED["EXCEL"] = EXPECTED["RFC4180"] = EXPECTED["DEFAULT"]


@pytest.mark.parametrize("name", list(EXPECTED))
def test_dialect_records(spark, name):
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(ROWS)], "i int, a string, b string, c string")
    recs = delimited.export_records(df.drop("i"), name, keep=[]).collect()
    assert [r.record for r in recs] == EXPECTED[name]


@pytest.mark.parametrize("name", ["DEFAULT", "TDF", "MYSQL"])
def test_written_files_parse_back(spark, scratch, name):
    df = spark.createDataFrame(ROWS, "a string, b string, c string").coalesce(1)
    path = scratch + "/" + name
    delimited.export_delimited(df, path, name)
    raw = b"".join(open(f, "rb").read() for f in sorted(glob.glob(path + "/part-*")))
    end = b"\n" if name == "MYSQL" else b"\r\n"
    assert raw.endswith(end) and raw.count(end) >= len(ROWS)
    back = delimited.read_delimited(spark, path, name, ["a", "b", "c"]).collect()
    want = [tuple(v if (v != "" or name != "MYSQL") else None for v in r) for r in ROWS]
    assert sorted(map(tuple, back), key=str) == sorted(want, key=str)
    if name != "MYSQL":
        parsed = list(csv.reader(io.StringIO(raw.decode("utf-8"), newline=""), delimiter=delimited.DIALECTS[name].delimiter))
        assert sorted(map(tuple, parsed), key=str) == sorted(tuple(v or "" for v in r) for r in ROWS)


def test_timestamp_and_balance_text(spark):
    df = spark.createDataFrame(
        [(datetime.datetime(2026, 3, 1, 4, 5, 6, 7), 1592.92), (datetime.datetime(2026, 3, 1), -40.0), (None, 1.0e7)],
        "ts timestamp_ntz, balance double",
    )
    recs = [r.record for r in delimited.export_records(df, "DEFAULT").collect()]
    assert recs == ["2026-03-01 04:05:06.000007,1592.92", "2026-03-01 00:00:00.000000,-40.0", ",10000000.0"]


def test_roundtrip_law(spark, base):
    rt = customer_jobs.export_delimited_roundtrip(spark, base)
    exported = delimited.field_texts(customer_jobs.customers(spark, base))
    for name in delimited.dialect_names():
        got = rt.where(rt.dialect == name).drop("dialect")
        if name == "MYSQL":
            exported_cmp = exported.select(*[
                __import__("pyspark.sql.functions", fromlist=["when"]).when(exported[c] != "", exported[c]).alias(c)
                for c in exported.columns
            ])
        else:
            exported_cmp = exported
        assert got.exceptAll(exported_cmp).count() == 0
        assert exported_cmp.exceptAll(got).count() == 0


def test_key_values_fixture(spark, scratch):
    df = spark.createDataFrame([("k", "v"), ("k", None), (None, "v"), (None, None), ("", "")], "k string, v string")
    for sep in ["\t", "::"]:
        out = f"{scratch}/kv{len(sep)}"
        write_key_values(df.coalesce(1), out, "k", "v", sep)
        raw = "".join(open(f, encoding="utf-8").read() for f in glob.glob(out + "/part-*"))
        assert sorted(raw.splitlines(keepends=True)) == sorted([f"k{sep}v\n", "k\n", "v\n", f"{sep}\n"])


def test_codec_extensions(spark, scratch):
    lines = key_value_lines(spark.createDataFrame([("a", "b")], "k string, v string"), "k", "v")
    for codec, ext in CODECS.items():
        out = f"{scratch}/{codec}"
        write_compressed(lines, out, codec=codec)
        parts = [f for f in os.listdir(out) if f.startswith("part-")]
        assert parts and all(f.endswith(ext) for f in parts)
        assert [r.value for r in spark.read.text(out).collect()] == ["a\tb"]
    with pytest.raises(ValueError):
        write_compressed(lines, f"{scratch}/zstd", codec="zstd")
    assert not os.path.exists(f"{scratch}/zstd")


PRINTER = {
    "DEFAULT": ['hello,"aaa""/aa","b,""""""""""""""b"', '"",," x "', 'a\tb,c\\d,"e\nf"', '"-1","#x",é'],
    "TDF": ['hello\t"aaa""/aa"\t"b,""""""""""""""b"', '""\t\t" x "', '"a\tb"\tc\\d\t"e\nf"', '"-1"\t"#x"\té'],
    "MYSQL": ['hello\taaa"/aa\tb,"""""""b', "\t\\N\t x ", "a\\\tb\tc\\\\d\te\\nf", "-1\t#x\té"],
}


@pytest.mark.parametrize("name", list(PRINTER))
def test_printer_records(spark, name):
    df = spark.createDataFrame(ROWS, "a string, b string, c string")
    recs = delimited.export_records(df, name, exact_printer=True).collect()
    assert [r.record for r in recs] == PRINTER[name]


def test_printer_leaves_inner_empty_fields_unquoted(spark):
    df = spark.createDataFrame([("x", "", None)], "a string, b string, c string")
    assert delimited.export_records(df, "DEFAULT", exact_printer=True).collect()[0].record == "x,,"


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_export_matches_sql(spark, sf):
    from recordflow.plans.customer_sql_export import EXPORT_DELIMITED
    from tests.conftest import data_dir

    base = data_dir(sf)
    assert_same_rows(customer_jobs.export_delimited(spark, base), EXPORT_DELIMITED, base)


def _printer_field(value, delimiter, first):
    """The CSV library's minimal-quoting print of one value, written out directly."""
    if value is None:
        return ""
    if value == "":
        return '""' if first else ""
    c = value[0]
    quote = (first and not (c.isascii() and c.isalnum())) or c <= "#"
    quote = quote or any(ch in value for ch in ("\n", "\r", '"', delimiter)) or value[-1] <= " "
    return '"' + value.replace('"', '""') + '"' if quote else value


def _mysql_field(value):
    if value is None:
        return "\\N"
    out = []
    for ch in value:
        out.append({"\\": "\\\\", "\t": "\\\t", "\n": "\\n", "\r": "\\r"}.get(ch, ch))
    return "".join(out)


def test_exact_printer_matches_python(spark, base):
    texts = delimited.field_texts(customer_jobs.customers(spark, base)).collect()
    want = Counter()
    for row in texts:
        values = list(row)
        for name, d in delimited.DIALECTS.items():
            if d.quoted:
                rec = d.delimiter.join(_printer_field(v, d.delimiter, i == 0) for i, v in enumerate(values))
            else:
                rec = d.delimiter.join(_mysql_field(v) for v in values)
            want[(name, int(values[0]), rec)] += 1
    got = Counter(tuple(r) for r in customer_jobs.csv_byte_identical_export(spark, base).collect())
    assert got == want
