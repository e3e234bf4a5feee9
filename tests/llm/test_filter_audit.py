"""The filter audit against filters applied one after the other in every order."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np

from panelkit.llm import filter_audit

DOCS = "doc_id long, text string, source string, mask string, part string"


def corpus() -> tuple[list[tuple], list[tuple]]:
    draw = random.Random(3)
    texts = [None, "", "short", "Äé " * 250, "Few BIG WORDS " * 90] + [" ".join(draw.choices([f"w{i}" for i in range(900)], k=k)) for k in (150, 199, 200, 260, 400)]
    texts += [f"{t or ''} {more}" for t in texts for more in ("# head", "ABCDEFGHIJKLMNOPQRSTUVWXYZ" * 3)]
    rows = [(i, draw.choice(texts), draw.choice(("s1", "s2", None, "")), "x", "y") for i in range(400)]
    rows += [rows[0], (0, rows[0][1], "other source", "x", "y"), (None, "short", "s1", "x", "y"), (1000, "x " * 40_000, "s2", "x", "y")]
    labels = [(i, draw.choice((0, 1, None)), draw.choice((0, 1, None))) for i in range(0, 500, 2)] + [(2, 1, 1)]
    return rows, labels


def brute_force(rows: list[tuple], labels: list[tuple]) -> dict:
    smallest: dict[str, int] = {}
    for i, text, *_ in rows:
        if i is not None:
            smallest[text or ""] = min(i, smallest.get(text or "", i))

    def failures(row: tuple) -> set[str]:
        text = row[1] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = (len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), re.search("[#$%&*|]", text), row[0] is not None and smallest[text] < row[0])
        return {f for f, failed in zip("ABCDE", tests, strict=True) if failed}

    good, toxic = ({r[0] for r in labels if r[i] == 1} for i in (1, 2))
    docs = [(r[2] or "", failures(r), r[0] in good, r[0] in toxic) for r in rows]
    result, shapley = {}, Counter()
    for part in {d[0] for d in docs}:
        for order in permutations("ABCDE"):
            left = gone = [d for d in docs if d[0] == part]
            everyone = left
            for step, f in enumerate(order, 1):
                gone, left = [d for d in left if f in d[1]], [d for d in left if f not in d[1]]
                shapley[part, f] += len(gone)
                result[part, "".join(order), step] = (
                    len(left), len(gone), sum(f in d[1] for d in everyone) - len(gone), sum(d[1] == {f} for d in everyone), sum(d[2] for d in gone), sum(d[3] for d in gone),
                )
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in result.items()}


def test_every_order_equals_brute_force(spark):
    rows, labels = corpus()
    docs, marks = spark.createDataFrame(rows, DOCS).repartition(4), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = filter_audit.interactions(filter_audit.failure_masks(docs), marks).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == brute_force(rows, labels)
    assert len(found) == 4 * 120 * 5
    assert filter_audit.interactions(filter_audit.failure_masks(docs.limit(0)), marks).count() == 0


def test_the_walk_visits_every_subset():
    draw = np.random.default_rng(1)
    masks, counts = np.arange(128), draw.integers(0, 50, (128, 2))
    states = filter_audit.survivors_by_subset(masks, counts, 7)
    for subset in range(128):
        assert (states[subset] == counts[masks & subset == 0].sum(axis=0)).all()
