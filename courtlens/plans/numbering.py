"""Gap-free numbering and size-checked joins.

A global ``row_number()`` without a partition runs in a single task. Numbering
here is a two-level prefix sum instead: rows fall into buckets of a fixed key
width; bucket totals (one row per bucket, a small table) are summed in order,
and each row adds its running sum inside its own bucket. No task ever holds
more than one bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtlens.plans.store import cut_lineage

# Keys per bucket of the two-level prefix sum. With dense keys a bucket holds at
# most this many rows; the bucket table holds (key range / width) rows.
BUCKET_WIDTH = 1 << 16
# Largest row count a computed side may have and still be broadcast.
BROADCAST_MAX_ROWS = 2_000_000


def join_small(
    big: DataFrame,
    small: DataFrame,
    on,
    how: str = "inner",
    max_rows: int = BROADCAST_MAX_ROWS,
    known_rows: int | None = None,
) -> DataFrame:
    """Join ``small`` by broadcast only when its size is known to be small.

    With ``known_rows`` (an upper bound the caller already has, e.g. the row
    count of a materialised table) the choice is made here. Without it the
    join is left to adaptive execution, which measures the small side's
    shuffle output at run time and broadcasts it only under
    ``spark.sql.adaptive.autoBroadcastJoinThreshold``; otherwise it stays a
    shuffle join. Either way a side that grows with the data never gets
    broadcast blindly, and no extra pass is spent measuring it.
    """
    if known_rows is not None and known_rows <= max_rows:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)


def prefix_offsets(
    df: DataFrame,
    key: str,
    weight: str | None = None,
    order_prefix: list[str] | None = None,
    bucket_width: int = BUCKET_WIDTH,
) -> DataFrame:
    """Add ``offset``: total weight of the rows before each row.

    Rows are ordered by ``order_prefix`` columns, then by the long ``key``
    (unique within a prefix). ``weight`` defaults to 1 per row, which makes
    ``offset + 1`` a 1-based row number.
    """
    prefix = list(order_prefix or [])
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    keyed = df.withColumn("_w", w).withColumn("_bucket", F.floor(F.col(key) / F.lit(bucket_width)))
    bucket = Window.partitionBy(*prefix, "_bucket")
    inside = bucket.orderBy(F.col(key)).rowsBetween(Window.unboundedPreceding, -1)
    # Running sum inside the bucket and the bucket's total come from the same
    # partitioning, so the input is computed and shuffled once; the bucket
    # totals below reuse that shuffle.
    local = keyed.withColumn("_local", F.coalesce(F.sum("_w").over(inside), F.lit(0))).withColumn(
        "_bucket_total", F.sum("_w").over(bucket)
    )
    totals = local.groupBy(*prefix, "_bucket").agg(F.max("_bucket_total").alias("_bucket_total"))
    before = Window.orderBy(*prefix, "_bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select(
        *prefix, "_bucket", F.coalesce(F.sum("_bucket_total").over(before), F.lit(0)).alias("_base")
    )
    joined = join_small(local.drop("_bucket_total"), bases, [*prefix, "_bucket"])
    return joined.withColumn("offset", (F.col("_base") + F.col("_local")).cast("long")).drop(
        "_w", "_bucket", "_base", "_local"
    )


def number_rows(
    df: DataFrame, key: str, name: str, order_prefix: list[str] | None = None, start: int = 1
) -> DataFrame:
    """Number rows ``start, start+1, ...`` in (order_prefix..., key) order."""
    out = prefix_offsets(df, key, None, order_prefix)
    return out.withColumn(name, (F.col("offset") + F.lit(start)).cast("long")).drop("offset")


def number_in_order(df: DataFrame, order: list[str], name: str, start: int = 1) -> DataFrame:
    """Number rows ``start, start+1, ...`` in the order of any columns.

    Rows are sorted in ranges and written; a row's number is its place in its
    range plus the sizes of the ranges before it, of which there are as many as
    partitions. ``order`` should tell all rows apart, since equal ones share a task.
    """
    # The generated id holds the partition in its upper bits and the place in its lower 33.
    ranges = df.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = cut_lineage(ranges.withColumn("_id", F.monotonically_increasing_id()))
    placed = placed.withColumn("_range", F.shiftright("_id", 33))
    sizes = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_base"))
    place = F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    numbered = placed.join(F.broadcast(bases), "_range")
    return numbered.withColumn(name, (F.col("_base") + place + F.lit(start)).cast("long")).drop("_id", "_range", "_base")
