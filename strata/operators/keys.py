"""Surrogate keys.

``assign_dense_keys`` numbers rows 1..N without gaps in a sort order.  A plain
``row_number()`` over an unpartitioned window would sort every row in one task,
so instead the rows are range-partitioned on the sort columns, sorted within
each partition and checkpointed (reliably, so a lost executor cannot change the
sampled range bounds between the two uses below).  Each row's position within
its partition comes from ``monotonically_increasing_id`` (partition index in
the upper bits, position in the lower 33 bits); a running total of the
per-partition counts - one small row per partition, broadcast - turns positions
into global ranks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import checkpoint_dir

_POSITION_BITS = 33


def _sort_orders(order_by: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_by]


def assign_dense_keys(df: DataFrame, order_by: Sequence[str | Column], id_col: str,
                      partitions: int | None = None) -> DataFrame:
    """Add ``id_col``: 1..N without gaps in ``order_by`` order (strings ascend by
    code point, NULL first, false before true).  Ties get distinct, arbitrary ids."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    orders = _sort_orders(order_by)
    # Without an explicit count, adaptive execution may merge neighbouring ranges of a small
    # input; merged ranges stay contiguous, so positions within them are still in order.
    ranged = df.repartitionByRange(partitions, *orders) if partitions else df.repartitionByRange(*orders)
    ranged = ranged.sortWithinPartitions(*orders).checkpoint(eager=True)
    tagged = ranged.withColumn("_row_tag", F.monotonically_increasing_id())
    tagged = tagged.withColumns({
        "_part": F.shiftright(F.col("_row_tag"), _POSITION_BITS),
        "_pos": F.col("_row_tag").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)),
    })
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    # One row per partition: bounded by the partition count, so broadcasting is safe.
    keyed = tagged.join(F.broadcast(offsets), "_part")
    keyed = keyed.withColumn(id_col, (F.col("_offset") + F.col("_pos") + F.lit(1)).cast("long"))
    return keyed.select(id_col, *df.columns)


def add_row_id(df: DataFrame, id_col: str) -> DataFrame:
    """Add a unique 64-bit id per row (unique, not consecutive; depends on partitioning)."""
    return df.withColumn(id_col, F.monotonically_increasing_id())
