"""Finds benchmark items inside documents, however long the document is.

An item counts as contained when a document holds at least ``THRESHOLD`` of its
distinct word shingles. Comparing MinHash signatures of both sides fails for a short item
in a long document, because the document's own shingles take all the minima. So only the
items are sketched: an item's sketch is its k smallest shingle hashes, and these are looked
up among all of the document's shingles. Items are partitioned by size, and each partition has the k
that makes a miss impossible (one more than the shingles that a match may lack). A document is
only searched for the partitions whose items it is long enough to contain. Candidates are then
verified by their exact share of shingles.

The items go to the tasks in blocks of bounded size, one pass over the documents for each
block; the documents are never shuffled or exploded.

Words are compared without case and without punctuation at their ends. Rules for odd input: null and empty
texts contain nothing and are contained nowhere. Items of fewer words than a shingle are one
shingle of their own length. Repeated rows are each reported. Empty tables give an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.storage import stored
from panelkit.session import table_path

SHINGLE_WORDS = 5
THRESHOLD = 0.8
#: Item shingles that the tasks hold at a time.
BLOCK_SHINGLES = 2_000_000
_PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


class Words:
    """Lower-case texts as numbered words, with one hash for each distinct word."""

    def __init__(self, texts: list[bytes | None]):
        index: dict[bytes, int] = {}
        numbers = [[index.setdefault(w, len(index)) for w in (t or b"").split()] for t in texts]
        bare = [w.strip(_PUNCTUATION) for w in index]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, bare), np.uint64, len(bare))
        real = np.fromiter(map(bool, bare), bool, len(bare))
        flat = np.fromiter((n for x in numbers for n in x), np.int64, sum(map(len, numbers)))
        of = np.repeat(np.arange(len(texts)), [len(x) for x in numbers])[real[flat]]
        self.hashes, self.of = hashes[flat[real[flat]]], of
        self.sizes = np.bincount(of, minlength=len(texts))

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every run of ``size`` words, and the text it is from."""
        n = max(0, len(self.hashes) - size + 1)
        mixed = np.zeros(n, np.uint64)
        for i in range(size):
            mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + self.hashes[i : i + n]
        mixed ^= mixed >> np.uint64(31)
        mixed *= np.uint64(0xBF58476D1CE4E5B9)
        mixed ^= mixed >> np.uint64(29)
        whole = self.of[:n] == self.of[size - 1 : size - 1 + n]
        return mixed[whole], self.of[:n][whole]


def item_shingles(items: DataFrame, size: int = SHINGLE_WORDS, fewest: int = 1) -> DataFrame:
    """``(item, shingle_words, shingles)``: the distinct shingle hashes of each item of at least ``fewest`` words, smallest first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words = Words([text])
                length = min(size, int(words.sizes[0]))
                if length and words.sizes[0] >= fewest:
                    rows.append((item, length, np.unique(words.shingles(length)[0]).view(np.int64)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int32(), pa.list_(pa.int64())), strict=True)], ["item", "shingle_words", "shingles"])

    return items.select(F.col("item_id").cast("long"), F.lower("text").cast("binary").alias("text")).mapInArrow(run, "item long, shingle_words int, shingles array<bigint>")


class Index:
    """One block of items: sketches by partition, and full shingle sets for verification."""

    def __init__(self, rows: list, threshold: float):
        self.items = np.array([r["item"] for r in rows], np.int64)
        sets = [np.array(r["shingles"], np.int64).view(np.uint64) for r in rows]
        self.sizes = np.array([len(s) for s in sets])
        self.needed = np.array([math.ceil(threshold * n - 1e-9) for n in self.sizes])
        self.partitions = []
        partition = np.array([[r["shingle_words"], int(n).bit_length()] for r, n in zip(rows, self.sizes, strict=True)])
        for words, size_class in np.unique(partition, axis=0).tolist():
            members = np.flatnonzero((partition == (words, size_class)).all(axis=1))
            depth = int((self.sizes[members] - self.needed[members]).max()) + 1
            sketch = self._sorted([np.sort(sets[m])[:depth] for m in members], members)
            self.partitions.append((words, int(self.needed[members].min()), *sketch, *self._sorted([sets[m] for m in members], members)))

    @staticmethod
    def _sorted(sets: list[np.ndarray], members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes, of = np.concatenate(sets), np.repeat(members, [len(s) for s in sets])
        order = np.argsort(hashes, kind="stable")
        return hashes[order], of[order]

    @staticmethod
    def _matches(hashes: np.ndarray, of: np.ndarray, keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, item, shingle) wherever a text's shingle is among the keys."""
        low, high = np.searchsorted(keys, hashes), np.searchsorted(keys, hashes, "right")
        hit = np.flatnonzero(high > low)
        times = (high - low)[hit]
        at = np.repeat(low[hit], times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        return np.repeat(of[hit], times), owners[at], np.repeat(hashes[hit], times)

    def search(self, texts: list[bytes | None]) -> Iterator[tuple[int, int, float]]:
        """(text, item, share of the item's shingles) of all matches."""
        words, made = Words(texts), {}
        for length, least, sketch, sketch_of, keys, keys_of in self.partitions:
            if length not in made:
                made[length] = words.shingles(length)
            hashes, of = made[length]
            long_enough = words.sizes[of] - length + 1 >= least
            hashes, of = hashes[long_enough], of[long_enough]
            text, item, _ = self._matches(hashes, of, sketch, sketch_of)
            candidates = np.unique(text * len(self.items) + item)
            if not len(candidates):
                continue
            own = np.isin(of, np.unique(candidates // len(self.items)))
            text, item, shingle = self._matches(hashes[own], of[own], keys, keys_of)
            shared = np.unique(np.stack([(text * len(self.items) + item).astype(np.uint64), shingle]), axis=1)[0]
            pairs, counts = np.unique(shared, return_counts=True)
            for pair, n in zip(pairs.tolist(), counts.tolist(), strict=True):
                text_number, item_number = divmod(pair, len(self.items))
                if n >= self.needed[item_number]:
                    yield text_number, item_number, n / int(self.sizes[item_number])


def contained_items(docs: DataFrame, items: DataFrame, size: int = SHINGLE_WORDS, threshold: float = THRESHOLD, block: int = BLOCK_SHINGLES, fewest: int = 1) -> DataFrame:
    """``(doc_id, item_id, containment)`` for every item of at least ``fewest`` words that a document contains."""
    result = "doc_id long, item_id long, containment double"
    known = stored(item_shingles(items, size, fewest), "benchmark-shingles")
    total = known.agg(F.sum(F.size("shingles"))).first()[0] or 0
    blocks = -(-total // block)
    found = docs.sparkSession.createDataFrame([], result)
    for number in range(blocks):
        index = Index(known.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == number).collect(), threshold)
        if len(index.items):
            found = found.union(_search(docs, index, result))
    return found


def _search(docs: DataFrame, index: Index, result: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                found = list(shared.value.search(part.column(1).to_pylist()))
                if found:
                    text, item, share = (np.array(x) for x in zip(*found, strict=True))
                    yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(text)), pa.array(shared.value.items[item]), pa.array(share)], ["doc_id", "item_id", "containment"])

    return docs.select(F.col("doc_id").cast("long"), F.lower("text").cast("binary").alias("text")).mapInArrow(run, result)


def without_benchmark(docs: DataFrame, items: DataFrame, fewest: int = 1) -> DataFrame:
    """The documents that contain no benchmark item of at least ``fewest`` words, with their own columns.

    Texts are told apart by their hashes, so null and shared ids neither save a leaking text nor cost a clean one.
    """
    found = contained_items(docs.select(F.xxhash64("text").alias("doc_id"), "text"), items, fewest=fewest)
    leaking = stored(found, "benchmark-hits").select(F.col("doc_id").alias("_found")).distinct()
    return docs.join(leaking, F.xxhash64(docs["text"]) == leaking["_found"], "left_anti")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document of the corpus."""
    return contained_items(*(spark.read.parquet(table_path(tables_dir, t)) for t in ("documents", "benchmark")))
