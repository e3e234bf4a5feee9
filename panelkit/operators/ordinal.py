"""Dense 1..n ids in name order, computed without a single-partition sort.

A global ``row_number()`` window moves every row into one task. Instead the
names are range-partitioned and sorted within partitions, each row takes its
position inside its partition, and a tiny table of per-partition counts
(one row per partition, so its size is bounded by the partition count, not
the data) turns positions into global ids via a broadcast join.

The range-partitioned names are checkpointed to the shared folder first: the
partition layout comes from sampling, and both passes (counts and ids) must
see the same layout even if an executor is lost in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.session import shared_dir

_LOW_BITS = (1 << 33) - 1


def dense_ids(names: DataFrame, column: str = "location", partitions: int | None = None) -> DataFrame:
    """``(column, id)`` with ids 1..n following the byte (code point) order of the text."""
    spark = names.sparkSession
    shared_dir(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    distinct = names.select(column).where(F.col(column).isNotNull()).distinct()
    ranged = distinct.repartitionByRange(n_parts, column).sortWithinPartitions(column)
    # monotonically_increasing_id is (partition index << 33) + position within
    # the partition, taken here in sorted order.
    positioned = ranged.select(column, F.monotonically_increasing_id().alias("_mid")).checkpoint(eager=True)
    parts = positioned.select(
        column, F.shiftrightunsigned("_mid", 33).alias("_part"), F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)).alias("_pos")
    )
    counts = parts.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    ids = parts.join(F.broadcast(offsets), "_part")
    return ids.select(column, (F.col("_offset") + F.col("_pos") + F.lit(1)).cast("long").alias("id"))
