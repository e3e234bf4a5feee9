"""Mixtures of sources against brute-force water-filling, on made-up documents."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from panelkit.llm import mixing

DOCS = "doc_id long, text string, source string, size string, place string"


def corpus() -> list[tuple]:
    draw = random.Random(5)
    counts = {"a": 400, "b": 5, "c": 60, "Ä": 30, "z": 1, None: 20, "": 3}
    rows = [(s, " ".join(["wörd"] * draw.choice((0, 1, 7, 40, 300)))) for s, n in counts.items() for _ in range(n)]
    rows += [("a", None), ("empty", ""), ("empty", None), ("b", " \t\n"), ("c", "x " * 30_000)]
    rows = [(i, t, s, "own size", None) for i, (s, t) in enumerate(rows)]
    return [*rows, rows[3], rows[-1]]


def filled(sizes: dict, weights: dict, amount: Fraction, epochs: int) -> dict:
    """Targets in exact arithmetic, by raising the common share source after source."""
    total, clamped = amount * sum(sizes.values()), set()
    while True:
        open_ = sum(weights[s] for s in sizes if s not in clamped)
        share = (total - sum(epochs * sizes[s] for s in clamped)) / open_ if open_ else 0
        above = {s for s in sizes if s not in clamped and weights[s] * share > epochs * sizes[s]}
        if not above:
            return {s: epochs * sizes[s] if s in clamped else weights[s] * share for s in sizes}
        clamped |= above


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), DOCS).repartition(5)


def test_targets_and_samples(docs):
    rows = mixing.mix(docs).collect()
    words = {i: len((t or "").split()) for i, t, *_ in corpus()}
    assert Counter((r["doc"]["doc_id"], r["size"]) for r in rows) == Counter((i, words[i]) for i, *_ in corpus())
    sizes, taken = Counter(), Counter()
    for r in rows:
        sizes[r["doc"]["source"]] += r["size"]
        taken[r["doc"]["source"]] += r["taken"]
        assert 0 <= r["taken"] <= 2 * r["size"] and r["doc"]["size"] == "own size"
    order = sorted((s for s in sizes if s is not None), key=str) + [None]
    wanted = filled(sizes, {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}, Fraction(3, 2), 2)
    for r in rows:
        assert r["source_size"] == sizes[r["doc"]["source"]] and r["target"] == pytest.approx(float(wanted[r["doc"]["source"]]))
    assert all(abs(taken[s] - wanted[s]) <= 1 for s in sizes)
    again = mixing.mix(docs.repartition(2)).collect()
    assert sorted((r["doc"]["doc_id"], r["taken"]) for r in again) == sorted((r["doc"]["doc_id"], r["taken"]) for r in rows)
    assert sum(r["taken"] not in (0, r["size"], 2 * r["size"]) for r in rows) <= len(sizes)


def test_other_seeds_take_other_documents(docs):
    one, other = ({r["doc"]["doc_id"]: r["taken"] for r in mixing.mix(docs, seed=s, columns=["doc_id"]).collect()} for s in (1, 2))
    assert one != other and sum(one.values()) == pytest.approx(sum(other.values()), abs=10)


def test_more_than_all_sources_can_give(docs):
    assert all(r["taken"] == 2 * r["size"] for r in mixing.mix(docs, amount=3.0).collect())


def test_repeated_documents_hold_the_words_taken(docs):
    mixed = mixing.mix(docs)
    found = defaultdict(list)
    for r in mixing.repeated(mixed).collect():
        found[r["doc"]["doc_id"]].append(len(r["doc"]["text"].split()))
    taken = Counter()
    for r in mixed.collect():
        taken[r["doc"]["doc_id"]] += r["taken"]
    assert {i: sum(n) for i, n in found.items()} == {i: n for i, n in taken.items() if n}


def test_empty_table(spark):
    assert mixing.mix(spark.createDataFrame([], DOCS)).count() == 0
