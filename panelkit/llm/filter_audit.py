"""How quality filters work together: what each one removes in every order of applying them.

A filter that rejects much may reject only what another one rejects too. Whether a document survives
depends on the set of filters applied, not on their order, so with n filters there are
2^n survivor counts per part of the corpus, and every step of every order is a difference of two of them.

Spark measures each document once and counts documents per part and failure mask, at most 2^n cells each.
A part's subsets of filters are then walked in Gray-code order, in which neighbours differ by one filter: each
cell keeps the number of active filters that it fails, and the running survivors change by the cells
whose number leaves or reaches zero.

Rules for odd input: a null text counts as empty, a null part as the empty string. A document without a label is
neither good nor toxic; one with several labels is what any of them says. Only a smaller id makes a
copy, so repeated rows of the smallest id, and rows without an id, are none. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.quality_rules import words_of
from panelkit.llm.storage import stored
from panelkit.session import table_path

MIN_WORDS, MIN_DISTINCT_PERCENT, MAX_CAPITALS_PERCENT = 200, 50, 2
#: The filters in the order of their bits. "E" needs the whole corpus, the others a single text.
FILTERS = "ABCDE"
#: What is counted in each cell.
COUNTS = ("documents", "good", "toxic")


def failure_masks(docs: DataFrame, part: str = "source") -> DataFrame:
    """``(doc_id, part, mask)`` of every row; bit i of ``mask`` is set if the document fails filter i.

    The filters reject short texts, poor vocabulary, many capitals, signs of markup or code, and copies.
    """
    text = F.coalesce("text", F.lit(""))
    step = docs.select(F.col("doc_id").alias("doc_id"), F.coalesce(F.col(f"`{part}`").cast("string"), F.lit("")).alias("part"), text.alias("text"), words_of(text).alias("words"))
    n_words, n_distinct = F.size("words"), F.size(F.array_distinct("words"))
    failed = [
        n_words < MIN_WORDS, 100 * n_distinct < MIN_DISTINCT_PERCENT * n_words,
        100 * F.regexp_count("text", F.lit("[A-Z]")) > MAX_CAPITALS_PERCENT * F.length("text"), F.col("text").rlike(r"[#$%&*|]"),
    ]
    mask = sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(failed)), F.lit(0))
    rows = stored(step.select("doc_id", "part", mask.alias("mask"), F.unhex(F.sha2("text", 256)).alias("digest")), "filter-masks")
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    # Joined on the id too, so a text with very many copies doesn't meet in one task.
    marked = rows.join(first, ["digest", "doc_id"], "left")
    is_copy = F.col("is_first").isNull() & F.col("doc_id").isNotNull()
    return marked.select("doc_id", "part", (F.col("mask") + F.when(is_copy, 1 << len(failed)).otherwise(0)).alias("mask"))


def survivors_by_subset(masks: np.ndarray, counts: np.ndarray, filters: int) -> np.ndarray:
    """What is left after each subset of filters; row s belongs to the subset with the bits of s."""
    states = np.empty((1 << filters, counts.shape[1]), np.int64)
    active, survivors, subset = np.zeros(len(masks), np.int64), counts.sum(axis=0), 0
    states[0] = survivors
    for step in range(1, 1 << filters):
        toggled = (step & -step).bit_length() - 1
        subset ^= 1 << toggled
        fails = masks >> toggled & 1 == 1
        if subset >> toggled & 1:
            survivors = survivors - counts[fails & (active == 0)].sum(axis=0)
            active += fails
        else:
            active -= fails
            survivors = survivors + counts[fails & (active == 0)].sum(axis=0)
        states[subset] = survivors
    return states


def removals(states: np.ndarray, alone: Sequence[int], names: str) -> list[tuple]:
    """One row for each order of the filters and step in it; ``alone`` is what fails one filter only."""
    n, kept = len(names), states[:, 0]
    failing = [int(kept[0] - kept[1 << f]) for f in range(n)]
    shares = [0] * n
    for subset in range(1 << n):
        before = subset.bit_count()
        for f in range(n):
            if not subset >> f & 1:
                shares[f] += factorial(before) * factorial(n - 1 - before) * int(kept[subset] - kept[subset | 1 << f])
    rows = []
    for order in permutations(range(n)):
        subset = 0
        for step, f in enumerate(order, 1):
            removed, good, toxic = (int(x) for x in states[subset] - states[subset | 1 << f])
            subset |= 1 << f
            rows.append(("".join(names[i] for i in order), step, int(kept[subset]), removed, failing[f] - removed, int(alone[f]), good, toxic, shares[f]))
    return rows


def interactions(masks: DataFrame, labels: DataFrame, names: str = FILTERS) -> DataFrame:
    """Per part, order of the filters and step: documents kept, removed here, removed earlier though they fail here,
    failing this filter alone, labelled ones lost here, and the sum of the filter's removals over all orders."""
    marks = labels.groupBy(F.col("doc_id").alias("of")).agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    joined = masks.join(marks, masks["doc_id"] == marks["of"], "left")
    cells = joined.groupBy("part", "mask").agg(F.count(F.lit(1)).alias("documents"), *[F.sum(F.coalesce(c, F.lit(0))).cast("long").alias(c) for c in COUNTS[1:]])
    fields = ("filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    types = [pa.string(), pa.int32(), *[pa.int64()] * 7]

    def walk(table: pa.Table) -> pa.Table:
        mask, counts = table.column("mask").to_numpy(), np.stack([table.column(c).to_numpy() for c in COUNTS], axis=1)
        alone = [counts[mask == 1 << f, 0].sum() for f in range(len(names))]
        rows = removals(survivors_by_subset(mask, counts, len(names)), alone, names)
        part = pa.repeat(table.column("part")[0], len(rows))
        return pa.table([part, *[pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]], ["part", *fields])

    schema = "part string, filter_order string, step int, " + ", ".join(f"{f} long" for f in fields[2:])
    return cells.groupBy("part").applyInArrow(walk, schema)


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five filters removes from every source of the corpus, in all 120 orders."""
    docs, labels = (spark.read.parquet(table_path(tables_dir, t)) for t in ("documents", "labels"))
    return interactions(failure_masks(docs), labels)
