"""Shards along a Hilbert curve, so that files can be skipped by several columns at once.

Sorting by one column lets readers skip files by that column only. Here each chosen
column is quantised into cells of about equal filling (numbers at approximate quantiles,
text by the rank of its values), the cells are the coordinates of a point, and rows are
sorted by the point's place on a Hilbert curve. Neighbours on the curve are neighbours
in every column, so each file of the sorted table covers a small range of all of them and
its Parquet statistics exclude it from most filters. Shards are runs of the sorted
rows, cut so that their row counts differ by one at most.

All steps are SQL functions: one range shuffle of the rows, whose written files give each
row its position.

Rules for odd input: nulls share the lowest cell of their column. Rows that agree in everything
lie next to each other, each with its own slot. Fewer rows than shards leave shards empty.
An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.llm.storage import new_folder, stored
from panelkit.operators.ordinal import dense_ids
from panelkit.session import table_path

SHARDS = 16
#: Each dimension has 2 ** BITS cells.
BITS = 6


def hilbert_index(point: Column, dimensions: int, bits: int = BITS) -> Column:
    """Place on the curve of an array of ``dimensions`` coordinates below 2 ** ``bits``.

    After J. Skilling, "Programming the Hilbert curve" (2004): undo the curve's
    rotations from the highest bit down, then read the bits of all axes in turn as a Gray code.
    """

    def unrotate(axes: Column, step: Column) -> Column:
        bit, axis = step["bit"], step["axis"]
        below, first, own = F.call_function("shiftleft", F.lit(1), bit) - 1, F.get(axes, F.lit(0)), F.get(axes, axis)
        is_set = F.call_function("shiftright", own, bit).bitwiseAND(1) == 1
        swapped = first.bitwiseXOR(own).bitwiseAND(below)
        return F.transform(
            axes,
            lambda x, i: F.when((i == 0) & is_set, x.bitwiseXOR(below)).when(((i == 0) | (i == axis)) & ~is_set & (axis > 0), x.bitwiseXOR(swapped)).otherwise(x),
        )

    steps = F.array(*[F.struct(F.lit(b).alias("bit"), F.lit(a).alias("axis")) for b in range(bits - 1, 0, -1) for a in range(dimensions)])
    turned = F.aggregate(steps, point, unrotate)
    # Row by row of bits, highest first, each bit flipped if the number of set bits before it is odd.
    places = F.array(*[F.struct(F.lit(b).alias("bit"), F.lit(a).alias("axis")) for b in range(bits - 1, -1, -1) for a in range(dimensions)])
    start = F.struct(F.lit(0).cast("long").alias("index"), F.lit(0).alias("parity"), turned.alias("axes"))

    def read(state: Column, place: Column) -> Column:
        parity = state["parity"].bitwiseXOR(F.call_function("shiftright", F.get(state["axes"], place["axis"]), place["bit"]).bitwiseAND(1))
        return F.struct((F.shiftleft(state["index"], 1) + parity).alias("index"), parity.alias("parity"), state["axes"].alias("axes"))

    return F.aggregate(places, start, read, lambda s: s["index"])


def _with_cells(rows: DataFrame, table: DataFrame, dimensions: Sequence[str], bits: int) -> DataFrame:
    """Add an array column ``point`` with the cell of each dimension."""
    cells, top = [], 2**bits - 1
    for number, name in enumerate(dimensions):
        value = F.col(f"doc.`{name}`")
        if isinstance(table.schema[name].dataType, T.StringType):
            ranks = stored(dense_ids(table.select(F.col(f"`{name}`").alias("value")), "value"), "dimension-ranks")
            count = ranks.agg(F.max("id")).first()[0] or 1
            ranks = ranks.select(F.col("value").alias(f"value{number}"), F.floor((F.col("id") - 1) * (top + 1) / F.lit(count)).cast("int").alias(f"cell{number}"))
            rows = rows.join(ranks, value == F.col(f"value{number}"), "left")
            cells.append(F.coalesce(F.col(f"cell{number}"), F.lit(0)))
        else:
            bounds = table.agg(F.percentile_approx(F.col(f"`{name}`").cast("double"), [(i + 1) / (top + 1) for i in range(top)], 20 * (top + 1))).first()[0] or []
            # The bounds ascend, so counting those below the value is a lookup of at most 2 ** bits steps.
            below = reduce(lambda a, b: a + b, [(value > F.lit(b)).cast("int") for b in bounds], F.lit(0))
            cells.append(F.coalesce(below, F.lit(0)))
    return rows.select("doc", F.array(*cells).alias("point"))


def along_curve(table: DataFrame, dimensions: Sequence[str], key: str, bits: int = BITS, shards: int = SHARDS) -> tuple[str, DataFrame]:
    """Write the table in curve order; returns its folder and the rows with ``shard`` and ``slot``.

    The rows are in the struct ``doc``. ``key`` orders rows of one cell.
    """
    spark = table.sparkSession
    rows = table.select(F.struct(*[F.col(f"`{c}`") for c in table.columns]).alias("doc"))
    placed = _with_cells(rows, table, dimensions, bits).select("doc", hilbert_index(F.col("point"), len(dimensions), bits).alias("curve"))
    order = [F.col("curve"), F.col(f"doc.`{key}`"), F.xxhash64("doc")]
    folder = new_folder(spark, "hilbert-order")
    placed.repartitionByRange(*order).sortWithinPartitions(*order).write.option("compression", "zstd").parquet(folder)
    # Tasks write one file each, numbered in the order of their ranges.
    file = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("int")
    read = spark.read.schema(placed.schema).parquet(folder)
    files = read.groupBy(file.alias("file")).agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    starts = stored(files.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"), "n"), "file-starts")
    total = starts.agg(F.sum("n")).first()[0] or 0
    position = F.col("start") + F.col("row")
    shard = F.floor(position * shards / F.lit(max(total, 1))).cast("int")
    first = F.ceil(shard * F.lit(total) / F.lit(shards)).cast("long")
    numbered = read.select("doc", "curve", file.alias("file"), F.col("_metadata.row_index").alias("row")).join(F.broadcast(starts), "file")
    return folder, numbered.select("doc", "curve", shard.alias("shard"), (position - first).alias("slot"))


def write_shards(placed: DataFrame, folder: str) -> None:
    """Write the rows' own columns, one subfolder per shard and each file in curve order.

    A filter on any of the dimensions then skips the files, and parts of files, that lie elsewhere on the curve.
    """
    ordered = placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    ordered.select("doc.*", "shard").write.partitionBy("shard").parquet(folder)


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document of the corpus, ordered along language, source and length."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    _, placed = along_curve(docs, ["lang", "source", "n_chars"], "doc_id")
    text = F.coalesce("doc.text", F.lit(""))
    return placed.select(
        "doc.doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
