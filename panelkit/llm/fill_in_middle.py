"""Fill-in-the-middle training texts: a document's middle moves to its end.

A model that reads prefix and suffix first learns to write what stands between them. Every
text is cut into units (code points by default). One full match of ``(unit)*`` by the ``regex``
library keeps every repetition of the group, so the ends of its captures give the number of units
and the offset of any cut, without a loop over the text. The library can't match texts of several million
characters at once, so those are matched in spans.

Where to cut, and which form a document takes, follows from a hash of the seed and its id, so reruns
and repeated tasks agree:

* ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle;
* ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle;
* ``plain``: the text as it is.

The marks share no sign at their edges, so a text without marks is cut and put together again
without loss. Each document is handled by itself, without a shuffle.

Rules for odd input: null and empty texts, and texts that contain a mark, stay plain; a null text gives an
empty one. Rows with equal ids are cut at the same draws; a null id draws like an empty one. An empty table
gives an empty result.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Sequence

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.session import table_path

PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")
CODE_POINT = r"(?s:.)"
LINE = r"[^\n]*\n|[^\n]+"
#: Of a hundred documents, how many are rearranged, and how many of these begin with the suffix.
REARRANGED, SUFFIX_FIRST = 90, 20
SEED = 1
#: Characters matched at once; each takes about 150 bytes meanwhile.
SPAN = 1_000_000
_RESULT = "struct<n: bigint, form: string, prefix_chars: bigint, middle_chars: bigint, output: string>"
_TYPES = {"n": pa.int64(), "form": pa.string(), "prefix_chars": pa.int64(), "middle_chars": pa.int64(), "output": pa.string()}


def draws(doc_id: int | None, seed: int = SEED) -> list[int]:
    """Four 32-bit numbers: two cuts, whether to rearrange, and the order."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4)]


def unit_ends(text: str, units: regex.Pattern, span: int = SPAN) -> Sequence[int]:
    """Where each unit of the text ends."""
    if len(text) <= span:
        match = units.fullmatch(text)
        if match is None:
            raise ValueError("the unit's pattern must match every part of a text")
        return match.ends(1)
    ends, at = array("q"), 0
    while at < len(text):
        found = units.match(text, at, at + span).ends(1)
        if at + span < len(text):
            found = found[:-1]  # the last one may go on beyond the span
        elif not found or found[-1] < len(text):
            raise ValueError("the unit's pattern must match every part of a text")
        if found:
            ends.extend(found)
            at = found[-1]
        else:
            span *= 2
    return ends


def rearrange(text: str | None, doc_id: int | None, units: regex.Pattern, seed: int = SEED) -> tuple[int, str, int | None, int | None, str]:
    """(number of units, form, characters of the prefix, characters of the middle, output)."""
    text = text or ""
    ends = unit_ends(text, units)
    n = len(ends)
    one, other, whether, order = draws(doc_id, seed)
    if not text or whether % 100 >= REARRANGED or any(m in text for m in MARKS):
        return n, "plain", None, None, text
    start, end = (ends[cut - 1] if cut else 0 for cut in sorted((one % (n + 1), other % (n + 1))))
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    if order % 100 < SUFFIX_FIRST:
        return n, "spm", start, end - start, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return n, "psm", start, end - start, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(docs: DataFrame, seed: int = SEED, unit: str = CODE_POINT) -> DataFrame:
    """Every input row as the struct ``doc``, with ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and the training text ``output``."""

    @F.arrow_udf(_RESULT)
    def cut(ids: pa.Array, texts: pa.Array) -> pa.Array:
        units = regex.compile(f"({unit})*")
        rows = [rearrange(text.as_py(), doc_id, units, seed) for doc_id, text in zip(ids.to_pylist(), texts, strict=True)]
        columns = zip(*rows, strict=True) if rows else [()] * len(_TYPES)
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, _TYPES.values(), strict=True)], list(_TYPES))

    doc = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    return docs.select(doc, cut(F.col("doc_id").cast("long"), F.col("text")).alias("cut")).select("doc", "cut.*")


def restored(output: Column, form: Column) -> Column:
    """The exact text behind a training text, read back from its marks."""
    parts = F.split(output, "|".join(MARKS))
    at = lambda *places: F.concat(*[F.get(parts, F.lit(p)) for p in places])
    return F.when(form == "plain", output).when(form == "psm", at(1, 3, 2)).otherwise(at(2, 3, 1))


def rearranged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Form and cuts of every document of the corpus, with digests of its training text and of the text read back from it."""
    made = fill_in_middle(spark.read.parquet(table_path(tables_dir, "documents")))
    back = restored(F.col("output"), F.col("form"))
    return made.select("doc.doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(back, 256).alias("restored_sha256"))
