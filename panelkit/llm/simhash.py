"""Near-duplicate documents by SimHash fingerprints and a binary trie self-join.

A fingerprint sums up a text's word shingles in 64 bits; texts that share most
shingles get fingerprints that differ in few bits. The join stores fingerprints
in a binary trie and walks pairs of nodes from the top: a pair carries the
number of bits in which its two paths differ and is dropped as soon as that
number exceeds the allowed distance.

To spread the walk, the 64 bits are cut into ``distance + 1`` blocks. Two
fingerprints within the distance agree on at least one block, so a trie with
that block's bits on top holds both in one subtree. The remaining bits are cut
again in the same way. Each fingerprint thus goes into (distance + 1)^2
subtrees of about 35 shared bits, which are small and independent. Equal fingerprints
are merged first, so a group of exact copies of any size is one entry.

Links become groups by repeated minimum exchange (large star, small star) on
tables in the shared folder; no task and no driver ever holds a whole group.

Rules for odd input: a null or empty text has fingerprint zero and is linked
like any other. Texts with fewer words than a shingle count as one shingle.
Repeated rows come out as often as they went in. A row without an id takes part in no group.
Texts that share an id are told apart, and each belongs to the group of its own fingerprint.
An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.storage import stored
from panelkit.session import table_path

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42
#: Node pairs that a task expands at a time; the rest waits on a stack.
PAIRS_AT_ONCE = 1 << 18
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def fingerprint(text: bytes | None, size: int = SHINGLE_WORDS) -> int:
    """Bit i is set if it is set in more than half of the shingle hashes."""
    words = (text or b"").translate(_LOWER).split()
    if not words:
        return 0
    count = max(1, len(words) - size + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(b" ".join(words[i : i + size]), SEED) for i in range(count)), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, 1 << 16):
        part = hashes[start : start + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fingerprint, text_hash)`` of every row, the fingerprint as a signed 64-bit number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.fromiter((fingerprint(t.as_py(), size) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks.view(np.int64)), batch.column(2)], ["doc_id", "fingerprint", "text_hash"])

    columns = F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"), F.xxhash64("text")
    return docs.select(*columns).mapInArrow(run, "doc_id long, fingerprint long, text_hash long")


def _blocks(width: int, parts: int) -> list[tuple[int, int]]:
    """Cut ``width`` bits into ``parts`` ranges of nearly equal length."""
    cuts = [width * i // parts for i in range(parts + 1)]
    return list(zip(cuts, cuts[1:], strict=False))


def _layouts(distance: int) -> list[tuple[np.ndarray, int]]:
    """Bit orders (top first) with the number of top bits that a pair within the distance shares in one of them."""
    found = []
    for a, b in _blocks(64, distance + 1):
        first, rest = list(range(a, b)), [i for i in range(64) if not a <= i < b]
        for c, d in _blocks(len(rest), distance + 1):
            found.append((np.array(first + rest[c:d] + rest[:c] + rest[d:]), b - a + d - c))
    return found


def _reordered(marks: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Fingerprints with the bit ``order[0]`` on top, and so on."""
    out = np.zeros(len(marks), np.uint64)
    for place, bit in enumerate(order):
        out |= ((marks >> np.uint64(63 - bit)) & np.uint64(1)) << np.uint64(63 - place)
    return out


def trie_pairs(marks: np.ndarray, starts: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs within ``distance`` bits inside each subtree.

    ``marks`` is sorted and distinct within each subtree, and ``starts`` holds the
    subtrees' bounds. A trie node is a run of ``marks`` that share their top bits,
    so the trie needs no memory of its own.
    """
    low, high = starts[:-1], starts[1:]
    stack = [(low, high, low, high, np.zeros(len(low), np.int64), 63)]
    while stack:
        a0, a1, b0, b1, differing, bit = stack.pop()
        if len(a0) > PAIRS_AT_ONCE:
            half = len(a0) // 2
            stack += [tuple(x[half:] for x in (a0, a1, b0, b1, differing)) + (bit,), tuple(x[:half] for x in (a0, a1, b0, b1, differing)) + (bit,)]
            continue
        alone = (a1 - a0 == 1) & (b1 - b0 == 1)
        if alone.any():  # two leaves: the rest of their paths is compared at once
            i, j = a0[alone], b0[alone]
            near = (i != j) & (np.bitwise_count(marks[i] ^ marks[j]) <= distance)
            yield i[near], j[near]
            a0, a1, b0, b1, differing = (x[~alone] for x in (a0, a1, b0, b1, differing))
        if not len(a0) or bit < 0:
            continue
        a_cut, b_cut = _first_set(marks, a0, a1, bit), _first_set(marks, b0, b1, bit)
        same = (a0 == b0) & (a1 == b1)
        children = [
            (a0, a_cut, b0, b_cut, differing), (a_cut, a1, b_cut, b1, differing), (a0, a_cut, b_cut, b1, differing + 1),
            tuple(x[~same] for x in (a_cut, a1, b0, b_cut, differing + 1)),
        ]
        merged = [np.concatenate(x) for x in zip(*children, strict=True)]
        useful = (merged[0] < merged[1]) & (merged[2] < merged[3]) & (merged[4] <= distance)
        useful &= ~((merged[0] == merged[2]) & (merged[1] == merged[3]) & (merged[1] - merged[0] == 1))
        stack.append(tuple(x[useful] for x in merged) + (bit - 1,))


def _first_set(marks: np.ndarray, low: np.ndarray, high: np.ndarray, bit: int) -> np.ndarray:
    """First index in each run [low, high) whose ``bit`` is set; the runs share all bits above it."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        mid = (low + high) // 2
        is_set = (marks[np.minimum(mid, len(marks) - 1)] >> np.uint64(bit)) & np.uint64(1) == 1
        high = np.where(open_ & is_set, mid, high)
        low = np.where(open_ & ~is_set, mid + 1, low)
    return low


def near_links(nodes: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs ``(a, b)`` of nodes whose fingerprints differ in at most ``distance`` bits.

    ``nodes`` has one row per distinct fingerprint: ``(node, fingerprint)``.
    """
    layouts = _layouts(distance)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            for number, (order, shared) in enumerate(layouts):
                path = _reordered(marks, order)
                subtree = (path >> np.uint64(64 - shared)) * np.uint64(len(layouts)) + np.uint64(number)
                yield pa.RecordBatch.from_arrays([pa.array(subtree.view(np.int64)), pa.array(path.view(np.int64)), batch.column(0)], ["subtree", "path", "node"])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[np.ndarray] = []
        for batch in batches:
            now = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            if not now.shape[1]:
                continue
            kept.append(now)
            if now[0, -1] == kept[0][0, 0]:
                continue  # one subtree so far
            rows = np.concatenate(kept, axis=1)
            whole = np.searchsorted(rows[0], rows[0, -1])  # the last subtree may go on in the next batch
            yield from joined(rows[:, :whole])
            kept = [rows[:, whole:]]
        if kept:
            yield from joined(np.concatenate(kept, axis=1))

    def joined(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        subtree, marks, node = rows[0], rows[1].view(np.uint64), rows[2]
        order = np.lexsort((marks, subtree))
        subtree, marks, node = subtree[order], marks[order], node[order]
        starts = np.append(np.flatnonzero(np.diff(subtree, prepend=subtree[0] - 1)), len(subtree))
        for i, j in trie_pairs(marks, starts, distance):
            if len(i):
                yield pa.RecordBatch.from_arrays([pa.array(np.maximum(node[i], node[j])), pa.array(np.minimum(node[i], node[j]))], ["a", "b"])

    placed = nodes.select("node", "fingerprint").mapInArrow(spread, "subtree long, path long, node long")
    return placed.repartition("subtree").sortWithinPartitions("subtree").mapInArrow(walk, "a long, b long").distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node with a link; ``root`` is the smallest node that it reaches.

    Each round ties all larger neighbours of a node to its smallest one, then all
    smaller neighbours too, and ends when no link changes. The rounds grow with the
    logarithm of the longest chain.
    """
    edges, before = stored(links.select("a", "b"), "links"), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = edges.union(edges.select("b", "a")).toDF("u", "v")
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        edges = stored(small.select("e.u", "e.v").where("u <> v").distinct().toDF("a", "b"), "links")


def near_duplicate_groups(docs: DataFrame, size: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """``(doc_id, fingerprint, component_id, text_hash, is_first)`` of every row.

    ``component_id`` is the smallest id reachable over links, its own included, and ``is_first`` marks the text that has it.
    """
    marks = stored(fingerprints(docs, size), "fingerprints")
    first = F.min(F.struct("doc_id", "text_hash")).alias("first")
    nodes = stored(marks.where("doc_id IS NOT NULL").groupBy("fingerprint").agg(first), "distinct-fingerprints")
    roots = smallest_reachable(near_links(nodes.select(F.col("fingerprint").alias("node"), "fingerprint"), distance))
    rooted = nodes.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    rooted = stored(rooted.select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")), "rooted-fingerprints")
    named = rooted.select("fingerprint", "root").join(rooted.groupBy("root").agg(F.min("first").alias("first")), "root")
    has_id = F.col("doc_id").isNotNull()
    is_first = has_id & (F.col("first") == F.struct("doc_id", "text_hash"))
    component = F.when(has_id, F.col("first.doc_id")).alias("component_id")
    return marks.join(named, "fingerprint", "left").select("doc_id", "fingerprint", component, "text_hash", is_first.alias("is_first"))


def one_of_each_group(docs: DataFrame, size: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """The document that has the smallest id of each group, with its own columns.

    Of several equal rows with that id one stays.
    """
    groups = near_duplicate_groups(docs, size, distance).where("doc_id IS NOT NULL")
    groups = stored(groups.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_text"), "is_first"), "near-duplicates")

    def only(texts: DataFrame, how: str, rows: DataFrame) -> DataFrame:
        return rows.join(texts, (rows["doc_id"] == texts["_id"]) & (F.xxhash64(rows["text"]) == texts["_text"]), how)

    kept = only(groups.where("NOT is_first").select("_id", "_text").distinct(), "left_anti", docs)
    repeated = groups.where("is_first").groupBy("_id", "_text").count().where("count > 1")
    if repeated.isEmpty():
        return kept
    repeated = stored(repeated.select("_id", "_text"), "repeated-texts")
    return only(repeated, "left_anti", kept).unionAll(only(repeated, "left_semi", kept).dropDuplicates(["doc_id", "text"]))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of every document in the corpus."""
    found = near_duplicate_groups(spark.read.parquet(table_path(tables_dir, "documents")))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
