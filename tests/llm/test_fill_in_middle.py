"""Fill-in-the-middle texts put together again, with cuts recomputed from their definition."""

from __future__ import annotations

import hashlib

import pytest
import regex
from pyspark.sql import functions as F

from panelkit.llm import fill_in_middle as fim

DOCS = "doc_id long, text string, n string, output string"


def corpus() -> list[tuple]:
    texts = ["plain words here", "a", "", None, "\n\r\n", "<P", "S>", "a<S>b", "<<P>>", "👩‍👩‍👧 é \x00 ß", "x<" * 50, "línea\n" * 30_000]
    rows = [(i, texts[i % len(texts)], "own", None) for i in range(300)]
    return [*rows, rows[0], (None, "no id at all", "own", None), (-5, "negative id", "own", None)]


def expected(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    n = len(text)
    if not text or h3 % 100 >= 90 or "<P>" in text or "<S>" in text or "<M>" in text:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    p, m, s = text[:a], text[a:b], text[b:]
    return (n, "spm", a, b - a, f"<S>{s}<P>{p}<M>{m}") if h4 % 100 < 20 else (n, "psm", a, b - a, f"<P>{p}<S>{s}<M>{m}")


def test_equal_to_the_definition_and_restored(spark):
    docs = spark.createDataFrame(corpus(), DOCS)
    rows = fim.fill_in_middle(docs).withColumn("back", fim.restored(F.col("output"), F.col("form"))).collect()
    assert len(rows) == len(corpus()) and {r["form"] for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        assert (r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) == expected(r["doc"]["doc_id"], r["doc"]["text"])
        assert r["back"] == (r["doc"]["text"] or "") and r["doc"]["n"] == "own"
    assert fim.fill_in_middle(docs.limit(0)).count() == 0


def test_cuts_at_line_borders(spark):
    docs = spark.createDataFrame([(i, "one\ntwo\n\nlast", "", "") for i in range(50)], DOCS)
    rows = fim.fill_in_middle(docs, unit=fim.LINE).where("form <> 'plain'").collect()
    assert {r["n"] for r in rows} == {4} and {r["prefix_chars"] for r in rows} == {0, 4, 8, 9, 13}


@pytest.mark.parametrize(("unit", "text"), [(fim.CODE_POINT, "abc\n" * 700), (fim.LINE, ("x" * 90 + "\n") * 40 + "end")])
def test_long_texts_are_matched_in_spans(unit, text):
    units = regex.compile(f"({unit})*")
    assert list(fim.unit_ends(text, units, span=25)) == list(fim.unit_ends(text, units))


def test_a_unit_must_match_everything():
    for span in (3, 100):
        with pytest.raises(ValueError, match="every part"):
            fim.unit_ends("aaaaaab", regex.compile("(a)*"), span)
