"""Language-model scores from a hierarchical Pitman-Yor model.

The model predicts a word from the word before it. Every such context is a
restaurant: the times a word followed the context are its customers, seated at tables by the
Chinese-restaurant process. Contexts with the same last letters share a parent restaurant, whose
customers are their tables, and all parents share the root, whose own base
stands for words never seen. Gibbs sweeps seat every word's customers anew, and
a text's probability averages the predictions of the states after the first sweeps.
Words are led to restaurants by a hash. Their number is fixed, so rare words of a large corpus share
some, while the menus grow with the corpus.

How it runs: tasks turn their documents into chunks of a few million tokens, count
each chunk's distinct (context, word) cells, and send only these to the word's
bucket. A frequent word is thus one entry per chunk and context, never one per
occurrence. Buckets seat their words and answer each chunk with the probabilities of
its cells, and the chunk adds them up per document. Between sweeps only the totals
per restaurant are gathered, whose number is fixed.

All occurrences of a word in a restaurant leave and sit down again together, given the rest of
the state; the totals of the other buckets are those of the sweep before.
Random draws are seeded by bucket and sweep, so a repeated task draws the same.

Rules for odd input: a null or empty text consists of the end token alone. Repeated rows
each count and are each scored. An empty table gives an empty result. If no document is
in the training part, every word is unknown and has probability one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.storage import new_folder, stored
from panelkit.session import table_path

#: Parent contexts (by the last two bytes of a word) and contexts (by the whole word) of each.
PARENTS, CHILDREN = 256, 256
CONTEXTS = PARENTS * CHILDREN
CHUNK_TOKENS = 3_500_000
SWEEPS = 3
#: Sweeps whose states are not yet averaged.
WARM_UP = 1
CONCENTRATION = 5.0
#: From this number on, customers sit down in groups of a sixteenth of those already seated.
ONE_BY_ONE = 64
FOLDS, HELD_OUT = 5, 1
#: Rows in which the totals of all buckets reach the driver.
GATHERED = 16
#: Stands for a missing id in packed numbers.
NO_ID = -(2**63)
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
_CELLS = "chunk long, bucket int, words binary, cells binary, contexts binary, counts binary"
_TOKENS = "chunk long, docs binary, lengths binary, places binary"
_FIELDS = "chunk long, bucket int, docs binary, lengths binary, places binary, words binary, cells binary, contexts binary, counts binary"


def _pack(values: np.ndarray, kind: str) -> bytes:
    """Compressed numbers. All first bytes come first, then all second ones, as they resemble each other."""
    planes = np.ascontiguousarray(values, kind).view(np.uint8).reshape(-1, np.dtype(kind).itemsize).T
    return zstandard.compress(planes.tobytes(), 3)


def _unpack(data: bytes, kind: str) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).reshape(-1).view(kind)


def is_held_out(doc_id: int | None) -> bool:
    return zlib.crc32(str(doc_id).encode()) % FOLDS == HELD_OUT


def _context(word: bytes) -> int:
    return zlib.crc32(word[-2:]) % PARENTS * CHILDREN + zlib.crc32(word) % CHILDREN


def chunks(docs: DataFrame, buckets: int, size: int = CHUNK_TOKENS) -> DataFrame:
    """Rows of two kinds: a chunk's token places (bucket -1), and its cells for each bucket."""

    def flush(number: int, index: dict[bytes, int], ids: list, tokens: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, index), np.uint64, len(index))
        context = np.fromiter(map(_context, index), np.int64, len(index))
        bucket = (hashes % np.uint64(buckets)).astype(np.int64)
        order = np.lexsort((hashes, bucket))
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        token, lengths = np.concatenate(tokens), np.array([len(t) for t in tokens])
        before = np.concatenate(([0], token[:-1]))  # word 0 is the end token, which also stands before each text
        cells, place = np.unique(rank[token] * CONTEXTS + context[before], return_inverse=True)
        learned = np.repeat([not is_held_out(i) for i in ids], lengths)
        counts = np.bincount(place[learned], minlength=len(cells))
        rows = [(number, -1, _pack([NO_ID if i is None else i for i in ids], "<i8"), _pack(lengths, "<i8"), _pack(place, "<u4"), None, None, None, None)]
        word, of = np.divmod(cells, CONTEXTS)
        cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
        edges = np.searchsorted(word, cuts)
        for b in np.flatnonzero(np.diff(cuts)):
            own = slice(edges[b], edges[b + 1])
            per_word = np.bincount(word[own] - cuts[b], minlength=cuts[b + 1] - cuts[b])
            rows.append((number, int(b), None, None, None, _pack(hashes[order[cuts[b] : cuts[b + 1]]], "<u8"), _pack(per_word, "<u4"), _pack(of[own], "<u2"), _pack(counts[own], "<u4")))
        types = [pa.int64(), pa.int32(), *[pa.binary()] * 7]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], [f.split()[0] for f in _FIELDS.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, total = TaskContext.get().partitionId() << 32, 0
        index, ids, tokens = {b"": 0}, [], []
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                words = (text.as_py() or b"").translate(_LOWER).split()
                words.append(b"")
                tokens.append(np.fromiter((index.setdefault(w, len(index)) for w in words), np.int32, len(words)))
                ids.append(doc_id)
                total += len(words)
                if total >= size:
                    yield from flush(number, index, ids, tokens)
                    number, total, index, ids, tokens = number + 1, 0, {b"": 0}, [], []
        if ids:
            yield from flush(number, index, ids, tokens)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInArrow(run, _FIELDS)


def seat(customers: np.ndarray, opening: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables taken by each dish's customers as they sit down one after the other.

    ``opening`` is the weight of a new table: (concentration + discount * tables) times the
    parent's probability of the dish.
    """
    tables = np.minimum(customers, 1).astype(np.int64)
    active, seated = np.flatnonzero(customers > 1), 1
    while len(active):
        group = np.minimum(1 if seated < ONE_BY_ONE else seated // 16, customers[active] - seated)
        chance = opening[active] / (opening[active] + seated - discount * tables[active])
        if seated < ONE_BY_ONE:
            tables[active] += rng.random(len(active)) < chance
        else:
            tables[active] += rng.binomial(group, np.clip(chance, 0, 1))
        seated += 1 if seated < ONE_BY_ONE else seated // 16
        active = active[customers[active] > seated]
    return tables


class Totals:
    """Customers and tables of every restaurant, and the discounts of the three levels.

    ``sums`` has the customers of all restaurants, then their tables, then the numbers of dishes with
    one and with two customers at each level.
    """

    def __init__(self, sums: np.ndarray):
        restaurants, dishes = sums[:-6].reshape(2, -1), sums[-6:].reshape(2, 3)
        cuts = [1, 1 + PARENTS]
        self.customers, self.tables = (np.split(x.astype(float), cuts) for x in restaurants)
        self.discounts = [float(np.clip(one / (one + 2 * two), 0.1, 0.95)) if one else 0.5 for one, two in dishes.T]

    def opening(self, level: int, of: np.ndarray | int) -> np.ndarray:
        return CONCENTRATION + self.discounts[level] * self.tables[level][of]

    def predict(self, level: int, of: np.ndarray | int, customers: np.ndarray, tables: np.ndarray, parent: np.ndarray) -> np.ndarray:
        own = customers - self.discounts[level] * tables
        return (own + self.opening(level, of) * parent) / (CONCENTRATION + self.customers[level][of])


class Bucket:
    """The seating of one bucket's words, from the cells that all chunks have counted."""

    def __init__(self, rows: list[dict], number: int):
        words = [_unpack(r["words"], "<u8") for r in rows]
        self.words, which = np.unique(np.concatenate(words), return_inverse=True)
        self.keys, start = [], 0
        for r, w in zip(rows, words, strict=True):
            self.keys.append(np.repeat(which[start : start + len(w)], _unpack(r["cells"], "<u4")) * CONTEXTS + _unpack(r["contexts"], "<u2"))
            start += len(w)
        counts = np.concatenate([_unpack(r["counts"], "<u4") for r in rows])
        self.cells, place = np.unique(np.concatenate(self.keys), return_inverse=True)
        self.counts = np.bincount(place, counts, len(self.cells)).astype(np.int64)
        self.word, self.context = np.divmod(self.cells, CONTEXTS)
        self.middle, self.parent_place = np.unique(self.cells // CHILDREN, return_inverse=True)
        self.middle_word, self.middle_context = np.divmod(self.middle, PARENTS)
        self.number = number
        self._settle(np.minimum(self.counts, 1), None)

    def _settle(self, tables: np.ndarray, middle_tables: np.ndarray | None) -> None:
        self.tables = tables
        self.middle_customers = np.bincount(self.parent_place, tables, len(self.middle)).astype(np.int64)
        self.middle_tables = np.minimum(self.middle_customers, 1) if middle_tables is None else middle_tables
        self.root_customers = np.bincount(self.middle_word, self.middle_tables, len(self.words)).astype(np.int64)

    def _upper(self, totals: Totals) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities at the root (an unseen word has all the base's share) and in the parents."""
        seen = self.root_customers > 0
        root = totals.predict(0, 0, self.root_customers, seen, ~seen)
        return root, totals.predict(1, self.middle_context, self.middle_customers, self.middle_tables, root[self.middle_word])

    def sweep(self, totals: Totals, number: int) -> None:
        rng = np.random.default_rng([self.number, number])
        root, middle = self._upper(totals)
        tables = seat(self.counts, totals.opening(2, self.context) * middle[self.parent_place], totals.discounts[2], rng)
        customers = np.bincount(self.parent_place, tables, len(self.middle)).astype(np.int64)
        self._settle(tables, seat(customers, totals.opening(1, self.middle_context) * root[self.middle_word], totals.discounts[1], rng))

    def probabilities(self, totals: Totals) -> np.ndarray:
        return totals.predict(2, self.context, self.counts, self.tables, self._upper(totals)[1][self.parent_place])

    def totals(self) -> np.ndarray:
        """This bucket's share of the sums that ``Totals`` takes."""
        levels = [
            (np.zeros(len(self.words), np.int64), self.root_customers, np.minimum(self.root_customers, 1), 1),
            (self.middle_context, self.middle_customers, self.middle_tables, PARENTS), (self.context, self.counts, self.tables, CONTEXTS),
        ]
        sums = [np.bincount(of, x[i], size) for i in (0, 1) for of, *x, size in levels]
        return np.concatenate([*sums, [(c == n).sum() for n in (1, 2) for _, c, _, _ in levels]]).astype(np.int64)


def _gather(cells: DataFrame, history: list[Totals]) -> Totals:
    """Totals over all buckets after as many sweeps as there are earlier totals."""

    def sums(bucket: int, total: np.ndarray) -> pa.Table:
        return pa.table([pa.array([bucket % GATHERED], pa.int32()), pa.array([_pack(total, "<i8")])], ["part", "sums"])

    def run(table: pa.Table) -> pa.Table:
        bucket = Bucket(table.to_pylist(), table.column("bucket")[0].as_py())
        for number, totals in enumerate(history):
            bucket.sweep(totals, number)
        return sums(bucket.number, bucket.totals())

    def add(table: pa.Table) -> pa.Table:
        return sums(table.column("part")[0].as_py(), sum(_unpack(x.as_py(), "<i8") for x in table.column("sums")))

    fields = "part int, sums binary"
    rows = cells.groupBy("bucket").applyInArrow(run, fields).groupBy("part").applyInArrow(add, fields).collect()
    found = Totals(sum((_unpack(r["sums"], "<i8") for r in rows), np.zeros(2 * (1 + PARENTS + CONTEXTS) + 6, np.int64)))
    if history:
        found.discounts = history[0].discounts
    return found


def score(docs: DataFrame, sweeps: int = SWEEPS, warm_up: int = WARM_UP, chunk_tokens: int = CHUNK_TOKENS) -> DataFrame:
    """Every document's token counts, unigram base score and model score (log10 of the text's probability)."""
    spark = docs.sparkSession
    folder = new_folder(spark, "language-model")
    found = chunks(docs, int(spark.conf.get("spark.sql.shuffle.partitions")), chunk_tokens)
    found.withColumn("kind", F.when(F.col("bucket") < 0, "tokens").otherwise("cells")).write.partitionBy("kind").parquet(folder)
    read = spark.read.schema(_FIELDS + ", kind string").parquet(folder)
    tokens, cells = read.where("kind = 'tokens'"), read.where("kind = 'cells'").select(*[f.split()[0] for f in _CELLS.split(", ")])
    merged = stored(cells.groupBy("bucket").applyInArrow(_merge, _CELLS), "language-model-counts")
    history: list[Totals] = []
    for _ in range(sweeps + 1):
        history.append(_gather(merged, history))
    learned, known = int(history[0].customers[2].sum()), int(history[0].tables[0][0])

    def answer(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        bucket = Bucket(rows, rows[0]["bucket"])
        total = np.zeros(len(bucket.cells))
        for number, totals in enumerate(history):
            if number > warm_up or number == len(history) - 1:
                total += bucket.probabilities(totals)
            if number < len(history) - 1:
                bucket.sweep(totals, number)
        logs = np.log10(total / max(1, len(history) - 1 - warm_up))
        word_counts = np.bincount(bucket.word, bucket.counts, len(bucket.words))
        out = [(r["chunk"], r["bucket"], _pack(logs[at := np.searchsorted(bucket.cells, k)], "<f4"), _pack(word_counts[np.unique(bucket.word[at])], "<u4"), r["cells"]) for r, k in zip(rows, bucket.keys, strict=True)]
        types = [pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], ["chunk", "bucket", "docs", "lengths", "places"])

    def add_up(table: pa.Table) -> pa.Table:
        types = [pa.int64(), pa.bool_(), *[pa.int64()] * 3, *[pa.float64()] * 2]
        first, *answers = sorted(table.to_pylist(), key=lambda r: r["bucket"])
        logs = np.concatenate([_unpack(r["docs"], "<f4") for r in answers]).astype(float)
        counts = np.concatenate([np.repeat(_unpack(r["lengths"], "<u4"), _unpack(r["places"], "<u4")) for r in answers])
        base = np.log10((counts + 0.5) / (learned + 0.5 * (known + 1)))
        ids, lengths, place = _unpack(first["docs"], "<i8"), _unpack(first["lengths"], "<i8"), _unpack(first["places"], "<u4")
        starts = np.cumsum(lengths) - lengths
        sums = [np.add.reduceat(x[place], starts) for x in ((counts > 0).astype(np.int64), base, logs)]
        ids = [None if i == NO_ID else i for i in ids.tolist()]
        held_out = [is_held_out(i) for i in ids]
        return pa.table([pa.array(x, t) for x, t in zip((ids, held_out, lengths, sums[0], np.full(len(ids), learned), sums[1], sums[2]), types, strict=True)], ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    fields = "chunk long, bucket int, docs binary, lengths binary, places binary"
    answers = cells.groupBy("bucket").applyInArrow(answer, fields)
    result = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return tokens.select("chunk", "bucket", "docs", "lengths", "places").union(answers).groupBy("chunk").applyInArrow(add_up, result)


def _merge(table: pa.Table) -> pa.Table:
    """A bucket's cells with a count, summed over the chunks, in one row."""
    b = Bucket(table.to_pylist(), 0)
    kept = b.counts > 0
    words, per_word = np.unique(b.word[kept], return_counts=True)
    row = (0, table.column("bucket")[0].as_py(), _pack(b.words[words], "<u8"), _pack(per_word, "<u4"), _pack(b.context[kept], "<u2"), _pack(b.counts[kept], "<u4"))
    types = [pa.int64(), pa.int32(), *[pa.binary()] * 4]
    return pa.table([pa.array([v], t) for v, t in zip(row, types, strict=True)], [f.split()[0] for f in _CELLS.split(", ")])


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model and unigram scores of every document in the corpus, a fifth of which is held out."""
    return score(spark.read.parquet(table_path(tables_dir, "documents")))
