"""Generated lines, rendering, previews and counts."""

from recordflow.functions.text import format_lines
from recordflow.operators.ordering import count_rows, preview
from recordflow.operators.sinks import write_lines
from recordflow.sources.numbers import generate_range


def test_generated_lines_round_trip(spark, scratch):
    ids = generate_range(spark, 1, 200, 4)
    assert ids.rdd.getNumPartitions() == 4
    out = scratch + "/hello"
    write_lines(ids.select(format_lines(["id"], suffix=" hello").alias("line")), out)
    got = sorted((r.value for r in spark.read.text(out).collect()), key=lambda s: int(s.split()[0]))
    assert got == [f"{i} hello" for i in range(1, 201)]


def test_offset_rendering_keeps_text(spark):
    df = spark.createDataFrame([(0, 'a,"b"\tc'), (7, "")], "byte_offset long, line string")
    assert [r.r for r in df.select(format_lines(["byte_offset", "line"], sep=",").alias("r")).collect()] == [
        '0,a,"b"\tc',
        "7,",
    ]


def test_preview_and_count(spark):
    df = spark.createDataFrame([(i % 7, i) for i in range(50)], "k int, v int")
    assert [tuple(r) for r in preview(df, 3, ["k", "v"]).collect()] == [(0, 0), (0, 7), (0, 14)]
    assert preview(df, 100).count() == 50
    assert count_rows(df).collect()[0].n_rows == 50
