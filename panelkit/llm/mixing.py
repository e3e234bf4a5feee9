"""Mixes sources to target weights without repeating any document too often.

A mixture takes a given number of words from all sources together, dealt out by weight. A small source with a
great weight would have to be repeated many times, so its target is clamped at a maximum number of
epochs, and the excess goes to the others in proportion to their weights, which may lift
further ones above their maximum, until none is above.

A source that is taken 1.4 times gives every document once, and a seeded sample of its documents, two fifths of
its words, a second time. The sample goes by a hash of the id: documents below a cut belong to it, and the
document at the cut is taken in part, so every source gives exactly its target, rounded to words. The cut is found from
word counts by the hash's first bits, and only documents that share them with it are sorted.

All steps are SQL functions. Texts are read once to be counted and never shuffled.

Rules for odd input: null and empty texts have no words and give none. The null source is a source of its own, after
all others. Repeated rows are each taken for themselves. A source without words has target zero. An empty table gives
an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.llm.storage import stored
from panelkit.operators.ordinal import dense_ids
from panelkit.session import table_path

#: Words of the mixture for each word of the corpus, and how often a document may be taken.
AMOUNT, EPOCHS = 1.5, 2
#: Weights of the sources in name order, over and over.
WEIGHTS = (3, 1, 2)
SEED = 7
#: The cut is narrowed down by 8 bits of the hash at a time; one in 2 ** CUT_BITS documents is sorted.
CUT_BITS = 16
WORD = r"[^\x20\x09-\x0D]+"


def source_sizes(sized: DataFrame) -> DataFrame:
    """``(source, source_size)``: the words of each source."""
    return sized.groupBy("source").agg(F.sum("size").cast("long").alias("source_size"))


def cycled_weights(sizes: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """Add ``weight``: the sources in name order, null last, take the given weights in turn."""
    numbers = stored(dense_ids(sizes, "source"), "source-numbers").withColumnRenamed("source", "name")
    last = numbers.count() + 1
    turn = F.pmod(F.coalesce("id", F.lit(last)) - 1, F.lit(len(weights))).cast("int")
    numbered = sizes.join(numbers, sizes["source"] == numbers["name"], "left")
    return numbered.select("source", "source_size", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn).alias("weight"))


def targets(weighed: DataFrame, amount: float = AMOUNT, epochs: float = EPOCHS) -> DataFrame:
    """Add ``target``: each source's share by weight of ``amount`` times all words, clamped at ``epochs`` times its size."""
    most = (epochs * F.col("source_size")).cast("double")
    words, open_ = weighed.agg(F.sum("source_size"), F.sum("weight")).first()
    total, clamped = amount * (words or 0), 0
    share = total / open_ if open_ else 0.0
    while True:  # each round brings one small row; the share only grows, so a clamped source stays clamped
        above = F.col("weight") * share > most
        n, taken, open_ = weighed.agg(F.count_if(above), F.sum(F.when(above, most)), F.sum(F.when(~above, F.col("weight")))).first()
        if n == clamped or not open_:
            return weighed.withColumn("target", F.least(most, F.col("weight") * share))
        clamped, share = n, (total - taken) / open_


def _cuts(sized: DataFrame, goals: DataFrame) -> DataFrame:
    """Per source, the first bits of the place where its sample ends, and the words still taken from documents with these bits."""
    cuts = goals.select("of", F.lit(0).cast("long").alias("cut"), "rest")
    before = Window.partitionBy("of").orderBy("bits").rowsBetween(Window.unboundedPreceding, -1)  # at most 256 rows
    for known in range(8, CUT_BITS + 1, 8):
        bits = F.shiftrightunsigned("place", 64 - known)
        inside = sized.join(cuts, F.col("source").eqNullSafe(F.col("of")) & (F.shiftrightunsigned(bits, 8) == F.col("cut")))
        summed = inside.groupBy("of", "rest", bits.alias("bits")).agg(F.sum("size").alias("words")).withColumn("earlier", F.coalesce(F.sum("words").over(before), F.lit(0)))
        found = summed.where("earlier <= rest AND rest < earlier + words")
        cuts = stored(found.select("of", F.col("bits").alias("cut"), (F.col("rest") - F.col("earlier")).alias("rest")), "sample-cuts")
    return cuts


def mix(docs: DataFrame, weigh=cycled_weights, amount: float = AMOUNT, epochs: float = EPOCHS, seed: int = SEED, columns: Sequence[str] | None = None) -> DataFrame:
    """Every document as the struct ``doc`` with ``size``, ``source_size``, ``target`` and ``taken``, the words the mixture takes of it.

    ``weigh`` adds the column ``weight`` to a table of sources and their sizes. ``columns`` names the input columns to carry (default: all).
    """
    doc = F.struct(*[F.col(f"`{c}`") for c in columns or docs.columns]).alias("doc")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    place = F.xxhash64(F.lit(seed), "doc_id", "text")
    sized = stored(docs.select(doc, F.col("source").alias("source"), size.alias("size"), place.alias("place")), "document-sizes")
    goals = targets(stored(weigh(stored(source_sizes(sized), "source-sizes")), "source-weights"), amount, epochs)
    wanted = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.floor(wanted / F.col("source_size"))).otherwise(0).cast("long")
    goals = goals.select(F.col("source").alias("of"), "source_size", "target", whole.alias("whole"), (wanted - whole * F.col("source_size")).alias("rest"))
    goals = stored(goals, "source-targets")
    cuts = _cuts(sized, goals).toDF("cut_of", "cut", "left")
    plan = stored(goals.join(cuts, F.col("of").eqNullSafe(F.col("cut_of")), "left").drop("cut_of", "rest"), "mixture-plan")

    planned = sized.join(plan, F.col("source").eqNullSafe(F.col("of"))).withColumn("bits", F.shiftrightunsigned("place", 64 - CUT_BITS))
    at_cut = F.coalesce(F.col("bits") == F.col("cut"), F.lit(False))
    order = Window.partitionBy("source").orderBy("place", "doc.doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.coalesce(F.sum("size").over(order), F.lit(0))
    parts = (
        (planned.where(~at_cut), F.when(F.col("bits") < F.col("cut"), F.col("size")).otherwise(0)),
        (planned.where(at_cut), F.least(F.greatest(F.col("left") - earlier, F.lit(0)), F.col("size"))),
    )
    both = [rows.select("doc", "size", "source_size", "target", (F.col("whole") * F.col("size") + more).alias("taken")) for rows, more in parts]
    return both[0].unionAll(both[1])


def repeated(mixed: DataFrame) -> DataFrame:
    """The mixture's documents: each as often as it is taken, with ``epoch`` from 0, the last one cut after the words taken of it."""
    copies = F.when(F.col("taken") > 0, F.sequence(F.lit(0), F.ceil(F.col("taken") / F.col("size")).cast("int") - 1)).otherwise(F.array().cast("array<int>"))
    rows = mixed.select("doc", "size", "taken", F.explode(copies).alias("epoch"))
    left = F.col("taken") - F.col("epoch") * F.col("size")
    text = F.when(left >= F.col("size"), F.col("doc.text")).otherwise(F.array_join(F.slice(F.regexp_extract_all("doc.text", F.lit(WORD), 0), 1, left.cast("int")), " "))
    fields = [F.col(f"doc.`{c}`") if c != "text" else text.alias(c) for c in mixed.schema["doc"].dataType.names]
    return rows.select(F.struct(*fields).alias("doc"), "epoch")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mixture of one and a half times the corpus takes of every document."""
    mixed = mix(spark.read.parquet(table_path(tables_dir, "documents")), columns=["doc_id"])
    return mixed.select("doc.doc_id", "size", "source_size", "target", "taken")
