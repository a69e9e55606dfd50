"""Web archives and Merkle manifests, against plain Python versions on rows made up for the tests."""

from __future__ import annotations

import gzip
import io
from base64 import b32encode
from hashlib import sha1, sha256
from pathlib import Path

import numpy as np
import pytest

from pyspark.errors import PythonException
from pyspark.sql import functions as F

from recordflow.llm import manifest, warc

PAGES = [
    (5, "https://a.example/one page?q=é", "<p>One</p>"),
    (3, None, "<p>One</p>"),
    (9, "https://a.example/\r\nSet: x", ""),
    (None, "https://b.example/", "<p>One</p>"),
    (7, "x", None),
    (-2, "x", "long é " * 400_000),
    (4, "x", "WARC/1.1\r\n\r\nWARC-Type: response\r\n\r\n"),
]


def archive(spark, folder, pages=PAGES, **options):
    rows = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    warc.write_warc(rows, folder, "page_id", "url", "html", **options)
    return warc.read_warc(spark, folder, payloads=True)


@pytest.mark.parametrize("min_bytes", [0, 11])
def test_pages_come_back_from_their_archive(spark, scratch, min_bytes):
    got = {r.key: r for r in archive(spark, f"{scratch}/web", min_bytes=min_bytes).collect()}
    revisits = {"5": "3", None: "3"} | ({"9": "7"} if min_bytes == 0 else {})
    if min_bytes:
        revisits = {}
    assert len(got) == len(PAGES) and all(r.intact for r in got.values())
    for key, _, html in PAGES:
        payload, row = (html or "").encode(), got[None if key is None else str(key)]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), b32encode(sha1(payload).digest()).decode())
        assert row.refers_to == revisits.get(row.key)
        assert row.record_type == ("revisit" if row.key in revisits else "response")
        assert bytes(row.payload) == (b"" if row.key in revisits else payload)
    assert got["3"].url is None and got["5"].url == "https://a.example/one%20page?q=%C3%A9"


def test_every_record_is_a_gzip_member_and_no_other_file_is_left(spark, scratch):
    archive(spark, f"{scratch}/web").count()
    names = sorted(p.name for p in Path(f"{scratch}/web").iterdir() if not p.name.startswith("."))
    assert names[0] == "_SUCCESS" and all(n.endswith(".warc.gz") for n in names[1:])
    for name in names[1:]:
        data = Path(f"{scratch}/web/{name}").read_bytes()
        starts = [i for i in range(len(data)) if data.startswith(b"\x1f\x8b\x08\x00\x00\x00\x00\x00", i)] + [len(data)]
        members = [gzip.decompress(data[a:z]) for a, z in zip(starts, starts[1:])]
        assert all(m.startswith(b"WARC/1.1\r\n") and m.endswith(b"\r\n\r\n") for m in members)


def test_damage_shows(spark, scratch):
    whole = warc.page_record("1", "x", b"some payload", "2026-01-01T00:00:00Z", None, False)
    text = gzip.decompress(whole)
    changed = gzip.compress(text.replace(b"some", b"same"))
    assert [r["intact"] for r in warc.read_records(io.BytesIO(whole + changed))] == [True, False]
    for broken, says in (whole[:-9], "ends within"), (gzip.compress(text[:-2]), "ends within"), (gzip.compress(text + b"x"), "ends within"):
        with pytest.raises(ValueError, match=says):
            list(warc.read_records(io.BytesIO(whole + broken)))
    Path(f"{scratch}/bad.warc.gz").write_bytes(whole[:-9])
    with pytest.raises(PythonException, match="ends within a record"):
        warc.read_warc(spark, scratch).collect()


def test_no_pages(spark, scratch):
    assert archive(spark, f"{scratch}/web", []).collect() == []


def digest(text):
    return sha256(text.encode()).hexdigest()


def tree(leaves):
    """The root and, for each leaf, the digests beside its way up."""
    beside, level, size = [""] * len(leaves), leaves, 1
    while len(level) > 1:
        for i in range(len(leaves)):
            at = i // size
            run = range(at // 3 * 3, min(at // 3 * 3 + 3, len(level)))
            beside[i] += "".join(level[j] for j in run if j != at)
        level, size = [digest("".join(level[i : i + 3])) for i in range(0, len(level), 3)], size * 3
    return level[0], beside


@pytest.mark.parametrize("leaves", [1, 2, 3, 4, 9, 10, 28, 82, 100])
def test_nodes_lie_where_the_formula_says(leaves):
    levels = manifest.levels_above(leaves)
    names = [str(i) for i in range(leaves)]
    log, level = manifest.build_log(names, levels), names
    for depth in range(levels + 1):
        places = manifest.place_in_log(depth, np.arange(len(level)), leaves, levels)
        assert [log[p] for p in places] == level
        level = [digest("".join(level[i : i + 3])) for i in range(0, len(level), 3)]
    assert log[-1] == tree(names)[0]


@pytest.mark.parametrize("levels", [1, 2, 9])
def test_proofs_lead_to_the_root(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "STRETCH", 3**levels)
    sizes = {None: 1, "": 2, "a": 31, "ß": 9, "b": 4, "one": 1, "Z": 3}
    rows = [(s, None if i == 5 else i, digest(f"{s}{i}"), "kept") for s, n in sizes.items() for i in range(n)]
    df = spark.createDataFrame(rows, "source string, id long, leaf string, place string").repartition(5)
    got = manifest.with_proofs(df, "source", "id", "leaf")
    assert got.columns == [*df.columns, "subroot", "root", "proof"]
    checked = got.withColumn("ends", manifest.folded("leaf", "proof")).withColumn("beside", manifest.siblings("proof"))
    sources = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    groups = {s: sorted((r for r in rows if r[0] == s), key=lambda r: (r[1] is not None, r[1])) for s in sources}
    trees = {s: tree([r[2] for r in groups[s]]) for s in sources}
    root, above = tree([trees[s][0] for s in sources])
    want = {
        r[2]: (trees[s][0], root, root, trees[s][1][i] + above[sources.index(s)])
        for s in sources
        for i, r in enumerate(groups[s])
    }
    assert {r.leaf: (r.subroot, r.root, r.ends, r.beside) for r in checked.collect()} == want
    broken = got.select(manifest.folded(F.sha2(F.lit(b"changed"), 256), "proof").alias("ends"), "root")
    assert broken.where("ends = root").isEmpty()


def test_lone_rows_repeated_rows_and_none(spark):
    def proofs(rows):
        df = spark.createDataFrame(rows, "source string, id long, leaf string")
        return manifest.with_proofs(df, "source", "id", "leaf").collect()

    assert [(r.subroot, r.root, r.proof) for r in proofs([("a", 1, "00" * 32)])] == [("00" * 32, "00" * 32, [])]
    assert len({r.root for r in proofs([("a", 1, "00" * 32)] * 5)}) == 1
    assert proofs([]) == []


def test_row_digests_keep_nulls_and_neighbours_apart(spark):
    rows = spark.createDataFrame([("a", "b"), ("ab", ""), ("ab", None), (None, "ab"), ("é", "1:-")], "x string, y string")
    got = [r[0] for r in rows.select(manifest.row_digest(F.col("x"), F.col("y"))).collect()]
    assert got == [digest(t) for t in ("1:a1:b", "2:ab0:", "2:ab-", "-2:ab", "2:é3:1:-")]
