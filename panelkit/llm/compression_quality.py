"""A quality classifier made of two zstandard dictionaries.

One dictionary is trained on good labelled texts, the other on bad ones. A text compresses
better with the dictionary of the texts that it resembles, so the difference of its
two compressed sizes, divided by their sum, tells good from bad. A logistic curve fitted on
labelled texts that neither dictionary has seen turns it into a probability.

A long text would soon outgrow the dictionaries and compress by its own repetitions. It
is therefore compressed in blocks, all of them, each starting anew from the dictionary.

The model is fitted on at most ``SAMPLE`` labelled documents of each class, chosen by a
hash of their id, of which at most ``SAMPLE_BYTES`` each are read, and is some ten kilobytes; every document is scored in
one pass without a shuffle. The curve weights each class by its number among all labelled
documents, so a probability means the same however many of them the sample takes.

Rules for odd input: null and empty texts get the score of an undecided text. Repeated rows get
equal scores. A null ``doc_id`` isn't held out. Labels that are null or without a document are left out. Without any labelled
document of one class there is nothing to learn, and every score is the share of good labels
(one half without labels). An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.session import table_path

SAMPLE = 3000
#: From the middle of a text that the model learns from.
SAMPLE_BYTES = 64 * 1024
DICTIONARY_BYTES = 32 * 1024
BLOCK_BYTES = 1024
#: One in so many sampled texts calibrates the curve; the others make the dictionaries.
CALIBRATING = 4
LEVEL = 3
#: A document counts as good from this probability on.
ACCEPT = 0.3
FOLDS, HELD_OUT = 5, 0


class Sizes:
    """Compressed sizes of texts under both dictionaries."""

    def __init__(self, good: bytes, bad: bytes):
        self.compressors = []
        for content in (good, bad):
            dictionary = zstandard.ZstdCompressionDict(content)
            dictionary.precompute_compress(level=LEVEL)
            self.compressors.append(zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=False, write_content_size=False, write_dict_id=False))

    def compare(self, text: bytes | None) -> float:
        """The difference of both sizes, from -1 (only the bad dictionary helps) to 1."""
        blocks = [text[i : i + BLOCK_BYTES] for i in range(0, len(text or b""), BLOCK_BYTES)]
        if not blocks:
            return 0.0
        good, bad = (sum(len(c.compress(b)) for b in blocks) for c in self.compressors)
        return (bad - good) / (bad + good)


def _dictionary(texts: list[bytes]) -> bytes:
    """The strings that these texts share most; for a handful of texts, the texts themselves."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, texts).as_bytes()
    except zstandard.ZstdError:  # too little to train on
        return b"\n".join(texts)[-DICTIONARY_BYTES:]


@dataclass
class Model:
    good: bytes
    bad: bytes
    #: Of the difference, and a constant.
    weights: np.ndarray

    def probabilities(self, texts: list[bytes | None]) -> np.ndarray:
        if not self.weights[0]:
            return self.calibrated(np.zeros(len(texts)))
        sizes = Sizes(self.good, self.bad)
        return self.calibrated(np.array([sizes.compare(t) for t in texts], float))

    def calibrated(self, differences: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(differences * self.weights[0] + self.weights[1], -30, 30)))


def fit(good: list[bytes], bad: list[bytes], totals: tuple[int, int] | None = None) -> Model:
    """Build the dictionaries from most of the texts and calibrate on the rest.

    ``totals`` are the numbers of good and bad texts that the samples stand for, by default their own.
    """
    if not good or not bad:
        share = 0.5 if not good and not bad else 0.99 if good else 0.01
        return Model(b"", b"", np.array([0.0, np.log(share / (1 - share))]))
    contents = tuple(_dictionary([t for i, t in enumerate(texts) if i % CALIBRATING] or texts) for texts in (good, bad))
    sizes = Sizes(*contents)
    rest = good[::CALIBRATING], bad[::CALIBRATING]
    x = np.array([sizes.compare(t) for texts in rest for t in texts])
    sizes_of_rest = [len(texts) for texts in rest]
    y = np.repeat([1.0, 0.0], sizes_of_rest)
    share = np.array(totals or (len(good), len(bad)), float)
    weight = np.repeat(share / share.sum() * len(x) / sizes_of_rest, sizes_of_rest)
    scale = np.array([max(x.std(), 1e-9), 1.0])
    rows, weights = np.column_stack([x, np.ones(len(x))]) / scale, np.zeros(2)
    for _ in range(50):  # Newton's method; the small penalty keeps separable classes finite
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (weight * (y - p)) - 0.01 * weights
        weights += np.linalg.solve((rows * (weight * p * (1 - p))[:, None]).T @ rows + 0.01 * np.eye(2), slope)
    return Model(*contents, weights / scale)


def labelled_sample(docs: DataFrame, labels: DataFrame, size: int = SAMPLE) -> tuple[list[bytes], list[bytes], tuple[int, int]]:
    """At most ``size`` good and ``size`` bad texts outside the held-out fold, and how many there are of each."""
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(FOLDS))
    chosen = labels.where(fold != HELD_OUT).select("doc_id", "quality")
    texts = []
    for quality in (1, 0):
        ids = chosen.where(F.col("quality") == quality).orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
        data = F.col("text").cast("binary")
        middle = F.substring(data, F.greatest(F.lit(1), F.floor((F.octet_length(data) - SAMPLE_BYTES) / 2).cast("int")), F.lit(SAMPLE_BYTES))
        found = docs.where("text is not null").select("doc_id", middle.alias("text")).join(F.broadcast(ids), "doc_id")
        rows = found.groupBy("doc_id").agg(F.min("text").alias("text")).orderBy("doc_id").collect()
        texts.append([bytes(r["text"]) for r in rows])
    counts = docs.where("text is not null").select("doc_id").join(chosen, "doc_id").groupBy("quality").count()
    total = {r["quality"]: r["count"] for r in counts.collect()}
    return texts[0], texts[1], (total.get(1, 0), total.get(0, 0))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``(doc_id, score)``: each text's probability of being good."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.probabilities(batch.column(1).to_pylist()))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInArrow(run, "doc_id long, score double")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document in the corpus; a fifth of the labels is never learned from."""
    docs, labels = (spark.read.parquet(table_path(tables_dir, t)) for t in ("documents", "labels"))
    scored = score(docs, fit(*labelled_sample(docs, labels)))
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(FOLDS)) == HELD_OUT
    held_out = F.coalesce(held_out, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted"))
