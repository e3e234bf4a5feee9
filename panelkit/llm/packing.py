"""Packing of tokenised documents into training sequences of fixed capacity.

Only the histogram of piece lengths matters for how well pieces fit together,
and it has at most ``capacity`` entries at any corpus size. On it the
configuration linear program of bin packing is solved: a configuration is a
multiset of sizes that fits one sequence, and the program covers every size
with as few configurations as possible. Multiplicative weights price the sizes
(a size loses weight as it gets covered), and a knapsack by dynamic programming
finds the configuration of greatest price. The solution is rounded to whole sequences, and what
is left is solved again until nothing is. The program's sizes are lengths rounded up; the pieces
behind them are chosen so that each sequence gets full. Only the smallest pieces, a twentieth of all tokens,
stay for the end and go where they fit best.

The outcome is a plan of at most a few thousand patterns. Each piece finds its place
from its rank among the pieces of its length, so placing them is one narrow join.

Rules for odd input: a null or empty text is one piece that holds only the end
mark. Repeated rows are packed each for itself. An empty table gives an empty result.
"""

from __future__ import annotations

import gc
import os
import re
import unicodedata
import zlib
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from itertools import chain, compress
from operator import not_

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.llm.storage import stored
from panelkit.session import table_path

CAPACITY = 4096
END_ID = 1
VOCABULARY = "word_bpe_49k.json"
#: The program leaves the smallest pieces, this share of all tokens, to fill up the last sequences.
FILLING = 0.05
#: Lengths that round up to the same number of units are one size to the program.
UNITS = 128
#: Rounds of one solution at most; each adds one configuration.
ROUNDS = 1000
#: A round covers this share of the scarcest size in its configuration: the least share with few sizes, the greatest with many.
STEPS = (0.01, 0.2)
#: How much price a size loses per step that covers it.
DISCOUNT = 0.8
#: Words whose ids a worker remembers from one part of its texts to the next; a part's own words are always kept.
KNOWN_WORDS = 500_000
#: Punctuation that may end a word; the apostrophe can begin a token of its own.
TAIL = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
CONTEXTUAL = re.compile("[\u03a3\u0130]")

_encoders: dict[str, WordEncoder] = {}


class WordEncoder:
    """Token ids of texts, word by word, with a memory of the words seen.

    The vocabulary's tokens span neither white space nor the border between letters and
    punctuation, so a text's ids are those of its words in a row, and "Word," is "word" and ",".
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one worker for each core
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.tokenizer, self.for_letters = Tokenizer.from_file(path), Tokenizer.from_file(path)
        # For lower-case words of letters only, the full rules come down to a split at white space.
        self.for_letters.normalizer = normalizers.Sequence([])
        self.for_letters.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}
        self.stems: dict[str, bytes] = {}

    def _learn(self, words: set[str]) -> None:
        words_and_stems = [(w, w.rstrip(TAIL)) for w in words]
        plain = [x for x in words_and_stems if x[1].isalpha()]
        self._learn_stems(list({s for _, s in plain}.difference(self.stems)))
        tails = {w[len(s) :] for w, s in plain}
        rest = list({w for w, s in words_and_stems if not s.isalpha()}.union(tails))
        others = {w: np.array(e.ids, "<u4").tobytes() for w, e in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False), strict=True)}
        self.known.update(others)
        stems = self.stems
        self.known.update([(w, stems[s] if len(s) == len(w) else stems[s] + others[w[len(s) :]]) for w, s in plain])

    def _learn_stems(self, stems: list[str]) -> None:
        groups = [stems[i : i + 64] for i in range(0, len(stems), 64)]
        for group, encoding in zip(groups, self.for_letters.encode_batch_fast([" ".join(g) for g in groups], add_special_tokens=False), strict=True):
            ids = np.array(encoding.ids, "<u4")
            data, start = ids.tobytes(), 0
            for stem, end in zip(group, (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist(), strict=True):
                self.stems[stem], start = data[start:end], end

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers."""
        for start in range(0, len(texts), 64):
            part = [t or "" for t in texts[start : start + 64]]
            # Texts with composed signs, or letters whose lower case depends on their place, keep to the full rules.
            split = [t.lower().replace("\n", " ").split(" ") if t.isascii() or (unicodedata.is_normalized("NFC", t) and not CONTEXTUAL.search(t)) else None for t in part]
            found = [list(map(self.known.get, words or ())) for words in split]
            # Empty ids stand for empty words, which cost nothing to learn again.
            unknown = set().union(*[compress(words, map(not_, ids)) for words, ids in zip(split, found, strict=True) if None in ids])
            if unknown:
                if len(self.known) + len(unknown) > KNOWN_WORDS:
                    self.known, self.stems = {}, {}
                self._learn(unknown)
            for text, words, ids in zip(part, split, found, strict=True):
                if words is None:
                    yield np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
                    continue
                if None in ids:
                    for at in [i for i, x in enumerate(ids) if x is None]:
                        ids[at] = self.known[words[at]]
                yield b"".join(ids)


def encoder(path: str) -> WordEncoder:
    """This worker's encoder for a tokenizer file."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def tokenizer_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Each document's ids, closed by the end mark and cut into pieces of at most ``capacity``.

    ``chunk`` is the task that made the piece and ``nth`` its number among the task's
    pieces of the same length.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, chunk int, nth long" + ", ids binary" * with_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, seen, end = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64), np.array([END_ID], "<u4").tobytes()
        words = encoder(tokenizer)
        gc.disable()  # the memory of words has no cycles, and the collector would walk it again and again
        try:
            for batch in batches:
                rows: list[tuple] = []
                for doc_id, data in zip(batch.column(0).to_pylist(), words.encode(batch.column(1).to_pylist()), strict=True):
                    data += end
                    for number, at in enumerate(range(0, len(data), 4 * capacity)):
                        part = data[at : at + 4 * capacity]
                        length = len(part) // 4
                        rows.append((doc_id, number, at // 4, length, zlib.crc32(part), chunk, int(seen[length]), part)[: 7 + with_ids])
                        seen[length] += 1
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)
        finally:
            gc.enable()

    names = [f.split()[0] for f in schema.split(", ")]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary()][: len(names)]
    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(run, schema)


def best_configuration(prices: np.ndarray, sizes: np.ndarray, most: np.ndarray, capacity: int) -> np.ndarray:
    """How often each size occurs in the configuration of greatest total price, at most ``most`` times (bounded knapsack)."""
    value, steps = np.zeros(capacity + 1), []
    for i, (price, size, left) in enumerate(zip(prices.tolist(), sizes.tolist(), np.minimum(most, capacity // sizes).tolist(), strict=True)):
        copies = 1
        while left > 0 and price > 0:  # 1, 2, 4, ... copies at a time make up any number
            copies = min(copies, left)
            more = value[: -copies * size] + copies * price
            better = more > value[copies * size :]
            if better.any():
                value[copies * size :][better] = more[better]
                steps.append((i, copies, copies * size, better))
            left -= copies
            copies *= 2
    counts, room = np.zeros(len(sizes), np.int64), int(value.argmax())
    for i, copies, used, better in reversed(steps):
        if room >= used and better[room - used]:
            counts[i] += copies
            room -= used
    return counts


def configuration_program(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, float]]:
    """Configurations with fractional amounts that cover the demand, by multiplicative weights."""
    covered, weights = np.zeros(len(sizes)), sizes / capacity
    step = float(np.clip(len(sizes) / 800, *STEPS))
    chosen: dict[bytes, float] = {}
    for _ in range(ROUNDS):
        counts = best_configuration(np.where(covered < 1, weights, 0.0), sizes, demand, capacity)
        used = counts > 0
        if not used.any():
            break
        amount = step * float((demand[used] / counts[used]).min())
        covered += amount * counts / demand
        weights = sizes / capacity * np.exp(-DISCOUNT / step * covered)
        chosen[counts.tobytes()] = chosen.get(counts.tobytes(), 0.0) + amount
    return [(np.frombuffer(c, np.int64), x) for c, x in chosen.items()]


class Supply:
    """The pieces that are left of each length, handed out for configurations of rounded sizes."""

    def __init__(self, left: dict[int, int], unit: int, capacity: int):
        self.left, self.unit, self.capacity = left, unit, capacity
        self.lengths = sorted(left)

    def demand(self) -> tuple[np.ndarray, np.ndarray]:
        """The sizes in units, and how many pieces there are of each."""
        lengths, left = (np.array([*x], np.int64) for x in (self.left, self.left.values()))
        sizes, place = np.unique(-(-lengths[left > 0] // self.unit), return_inverse=True)
        return sizes, np.bincount(place, left[left > 0], len(sizes)).astype(np.int64)

    def _longest(self, most: int, above: int, taken: dict[int, int]) -> Iterator[int]:
        """Lengths up to ``most`` and over ``above`` of which a piece is left, longest first."""
        at = bisect_right(self.lengths, most) - 1
        while at >= 0 and self.lengths[at] > above:
            if self.left[self.lengths[at]] > taken.get(self.lengths[at], 0):
                yield self.lengths[at]
            at -= 1

    def take(self, times: int, slots: list[int]) -> Iterator[tuple[int, dict[int, int]]]:
        """Up to ``times`` configurations as patterns of lengths; ``slots`` lists their sizes, greatest first.

        Rounded sizes leave some room. So the last two pieces are chosen together to fill the
        sequence, or else the last one is the longest that fits.
        """
        while times:
            pattern: dict[int, int] = {}
            room = self.capacity
            for i, size in enumerate(slots):
                above = (size - 1) * self.unit
                fitting = self._longest(room if i == len(slots) - 1 else size * self.unit, above, pattern)
                length = first = next(fitting, None)
                if first is None:
                    return  # other configurations have taken the pieces of this size
                if i == len(slots) - 2:
                    length = next((x for x in chain([first], fitting) if self.left.get(room - x, 0) > pattern.get(room - x, 0) + (room == 2 * x)), first)
                pattern[length] = pattern.get(length, 0) + 1
                room -= length
            each = min(times, *(self.left[x] // n for x, n in pattern.items()))
            for length, n in pattern.items():
                self.left[length] -= each * n
                if not self.left[length]:
                    del self.lengths[bisect_left(self.lengths, length)]
            times -= each
            yield each, pattern


def rounded_program(supply: Supply) -> Iterator[tuple[int, dict[int, int]]]:
    """Patterns from whole numbers of configurations: each solution is rounded, and what is left is solved again.

    Amounts are rounded down; where that leaves nothing, each configuration is taken once.
    """
    while supply.lengths:
        sizes, demand = supply.demand()
        solved = sorted(configuration_program(sizes, demand, supply.capacity // supply.unit), key=lambda c: -c[1])
        down = any(amount >= 1 for _, amount in solved)
        for counts, amount in solved:
            yield from supply.take(int(amount) if down else 1, np.repeat(sizes, counts)[::-1].tolist())


def packing_plan(histogram: dict[int, int], capacity: int = CAPACITY) -> tuple[list[tuple[int, dict[int, int]]], int]:
    """Patterns ``(how many sequences, {length: pieces in each})`` that hold exactly the histogram's pieces, and how many tokens the program has placed."""
    left = {length: n for length, n in sorted(histogram.items()) if n}
    filling = FILLING * sum(x * n for x, n in left.items())
    small = {}
    for length, n in left.items():
        filling -= length * n
        if filling < 0:
            break
        small[length] = n
    large = {x: n for x, n in left.items() if x not in small}
    plan = list(rounded_program(Supply(large, max(1, -(-capacity // UNITS)), capacity)))
    placed = sum(times * sum(x * n for x, n in pattern.items()) for times, pattern in plan)
    return _best_fit(plan, small, capacity), placed


def _best_fit(plan: list[tuple[int, dict[int, int]]], left: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Add the pieces that are left, largest first, each to the fullest sequence with room for it."""
    by_room: dict[int, list[tuple[int, dict[int, int]]]] = {}
    rooms: list[int] = []

    def put(room: int, times: int, pattern: dict[int, int]) -> None:
        if room not in by_room:
            by_room[room] = []
            insort(rooms, room)
        by_room[room].append((times, pattern))

    for times, pattern in plan:
        put(capacity - sum(x * n for x, n in pattern.items()), times, pattern)
    for length in sorted(left, reverse=True):
        pending = left[length]
        while pending:
            at = bisect_left(rooms, length)
            room = rooms[at] if at < len(rooms) else capacity
            times, pattern = by_room[room].pop() if at < len(rooms) else (pending, {})
            if at < len(rooms) and not by_room[room]:
                del by_room[room], rooms[at]
            each = min(room // length, pending)
            filled = min(times, pending // each)
            put(room - each * length, filled, pattern | {length: pattern.get(length, 0) + each})
            pending -= filled * each
            if times > filled and pattern:
                put(room, times - filled, pattern)
    return [p for patterns in by_room.values() for p in patterns]


def place(parts: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces."""
    per_task = stored(parts.groupBy("length", "chunk").agg(F.count(F.lit(1)).alias("n")), "piece-counts")
    # At most ``capacity`` rows, whatever the size of the corpus.
    histogram = {int(r["length"]): int(r["n"]) for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    first: list[tuple[int, int, int, int, int]] = []  # length, first rank, first sequence, pieces in each, offset
    rank, sequence = dict.fromkeys(histogram, 0), 0
    for times, pattern in packing_plan(histogram, capacity)[0]:
        offset = 0
        for length, each in pattern.items():
            first.append((length, rank[length], sequence, each, offset))
            rank[length] += times * each
            offset += length * each
        sequence += times
    table = np.array(sorted(first), np.int64).reshape(-1, 5)

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = np.searchsorted(table[:, 0], np.arange(capacity + 2))
        for batch in batches:
            length, nth = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "nth"))
            at = np.empty(len(length), np.int64)
            for x in np.unique(length):
                own = length == x
                at[own] = bounds[x] + np.searchsorted(table[bounds[x] : bounds[x + 1], 1], nth[own], "right") - 1
            _, start, sequence_id, each, offset = table[at].T
            columns = [pa.array(sequence_id + (nth - start) // each), pa.array(offset + (nth - start) % each * length)]
            kept = [n for n in batch.schema.names if n != "nth"]
            yield pa.RecordBatch.from_arrays([batch.column(n) for n in kept] + columns, [*kept, "sequence_id", "offset"])

    before = Window.partitionBy("length").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    earlier = per_task.select("length", "chunk", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    ranked = parts.join(earlier, ["length", "chunk"])
    ranked = ranked.select(*[c for c in parts.columns if c not in ("nth", "chunk")], (F.col("nth") + F.col("earlier")).alias("nth"))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ranked.schema if f.name != "nth")
    return ranked.mapInArrow(locate, f"{schema}, sequence_id long, offset long")


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """One row per piece with its place in a sequence; ``with_ids`` keeps the token ids."""
    return place(stored(pieces(docs, tokenizer, capacity, with_ids), "pieces"), capacity)


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``(sequence_id, ids)``, from pieces that kept their ids.

    A sequence has a fixed capacity, so the rows gathered for it are bounded.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda all_, x: F.concat(all_, x["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document piece of the corpus, in sequences of 4096 tokens, with a checksum of the ids packed there."""
    packed = pack(spark.read.parquet(table_path(tables_dir, "documents")), tokenizer_path(), with_ids=True)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
