"""Quality rules whose limits follow the data of each language and source.

Fixed cutoffs ("at most 10 % symbols") suit one source and ruin the next. Here
every document is measured once, the measures of each (language, source) group
are summed up in KLL quantile sketches, and a document is rejected when one of
its measures lies far outside the middle half of its own group. The sketches
merge, so the same pass also serves languages and the whole corpus. A group's quantiles
are blended with those of its language, and these with the corpus's, by the number of documents: a large
source is judged by its own form, a small one mostly by its language.

All steps are SQL functions. The texts are read once; what is shuffled and
joined are the sketches and a few numbers per document.

Rules for odd input: a null or empty text has no words and fails the base
rule. Null languages or sources form groups of their own. Repeated rows are
judged alike, one output row each. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.storage import stored
from panelkit.session import table_path

SPACES = " \t\n\x0b\f\r"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: With so many documents, a group's quantiles and those of its language count alike.
HALF_OWN = 200
#: A limit lies this many half-spreads (median to quartile) from the median.
REACH = 8.0
#: The judged ratios: (name, expression over the counts, least half-spread, also limited from below).
#: The least half-spread keeps groups with nearly constant values from rejecting small deviations.
RATIOS = (
    ("symbols_per_word", "n_symbols / n_words", 0.03, False),
    ("repeated_lines", "n_dup_lines / n_lines", 0.08, False),
    ("repeated_words", "n_repeat_words / n_words", 0.05, False),
    ("word_length", "word_chars / n_words", 0.3, True),
)


def words_of(text: Column) -> Column:
    """The runs of signs other than white space (ASCII); none for a null text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def measure(docs: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Each document's counts, with the chosen input columns (default: all) in the struct ``doc``."""
    doc = F.struct(*[F.col(f"`{c}`") for c in columns or docs.columns])
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    step = docs.select(
        doc.alias("doc"), F.col("lang").alias("lang"), F.col("source").alias("source"), words_of(F.col("text")).alias("words"),
        lines.alias("lines"), F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
    )
    windows = F.when(
        F.size("words") > 2,
        F.transform(F.sequence(F.lit(0), F.size("words") - 3), lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2))),
    ).otherwise(F.array().cast("array<bigint>"))
    step = step.select(
        "doc", "lang", "source", "n_symbols", F.size("words").cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"), (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"), windows.alias("windows"),
    )
    counts = ["doc", "lang", "source", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines"]
    # Sorted by hash, equal windows are neighbours. Texts without a repeated window skip the sort.
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    step = step.select(*counts, F.when(F.size(F.array_distinct("windows")) < F.size("windows"), placed).alias("placed"))
    found_twice = F.filter("placed", lambda x, i: (x["h"] == F.get("placed", i + 1)["h"]) | ((i > 0) & (x["h"] == F.get("placed", F.greatest(i - 1, F.lit(0)))["h"])))
    covered = F.size(F.array_distinct(F.flatten(F.transform(found_twice, lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2)))))
    step = step.select(*counts, F.when(F.col("placed").isNull(), 0).otherwise(covered).cast("long").alias("n_repeat_words"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return step.withColumn("base_failed", failed)


def group_limits(measured: DataFrame) -> DataFrame:
    """Lowest and highest accepted ratios per (lang, source), from the documents that pass the base rule."""
    names = [r[0] for r in RATIOS]
    passed = measured.where(~F.col("base_failed")).select("lang", "source", *[F.expr(e).alias(n) for n, e, _, _ in RATIOS])
    by_source = stored(passed.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(n).alias(n) for n in names]), "quality-sketches")
    merged = [F.kll_merge_agg_double(n).alias(f"{n}_wide") for n in names]
    by_lang = by_source.groupBy(F.col("lang").alias("l")).agg(F.sum("n").alias("n_wide"), *merged)
    overall = by_source.agg(*[F.kll_merge_agg_double(n).alias(f"{n}_all") for n in names])
    wide = by_source.join(by_lang, F.col("lang").eqNullSafe(F.col("l"))).join(F.broadcast(overall))  # one row

    def limits(name: str, spread: float, both: bool) -> list[Column]:
        def quantile(q: float) -> Column:
            own, language, corpus = (F.kll_sketch_get_quantile_double(F.col(f"{name}{part}"), F.lit(q)) for part in ("", "_wide", "_all"))
            language = (F.col("n_wide") * language + HALF_OWN * corpus) / (F.col("n_wide") + HALF_OWN)
            return (F.col("n") * own + HALF_OWN * language) / (F.col("n") + HALF_OWN)

        low, mid, high = map(quantile, (0.25, 0.5, 0.75))
        least = mid - REACH * F.greatest(mid - low, F.lit(spread)) if both else F.lit(float("-inf"))
        return [least.alias(f"{name}_min"), (mid + REACH * F.greatest(high - mid, F.lit(spread))).alias(f"{name}_max")]

    return wide.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), *[x for n, _, s, both in RATIOS for x in limits(n, s, both)])


def judge(docs: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Every document's ``doc`` struct, counts, ``base_failed`` and ``kept``.

    ``columns`` names the input columns to carry; leave out the text where only
    verdicts are needed.
    """
    measured = stored(measure(docs, columns), "quality-measures")
    limits = stored(group_limits(measured), "quality-limits")
    within = [F.expr(e).between(F.col(f"{n}_min"), F.col(f"{n}_max")) for n, e, _, _ in RATIOS]
    fits = within[0]
    for w in within[1:]:
        fits = fits & w
    joined = measured.join(limits, F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")), "left")
    kept = F.when(F.col("base_failed"), False).otherwise(F.coalesce(fits, F.lit(True)))
    return joined.select("doc", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass the rules, with their own columns."""
    return judge(docs).where("kept").select("doc.*")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document in the corpus."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return judge(docs, ["doc_id"]).select("doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
