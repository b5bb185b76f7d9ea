"""Positions within a key, in order, without putting a hot key in one task.

``row_number().over(Window.partitionBy(key).orderBy(...))`` sends every row
of a key to one task.  One patient can hold a large share of all batches,
so positions are computed in two levels instead:

1. Rows are cut into buckets of at most ``width`` consecutive values of a
   coarse, order-preserving integer (the batch number).  A window over
   ``(key, bucket)`` gives each row its running position inside its bucket;
   these windows are small and spread over many tasks.
2. Bucket totals (one row per bucket, a few numbers each) get a running sum
   over the buckets of each key, which is the bucket's offset.  This window
   only sees ``rows / width`` rows of a hot key.

The offset is joined back on ``(key, bucket)``; the large side is already
partitioned that way by the first window, so only the small side shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dxlens.session import checkpoint_dir

# Upper bound of a bucket: NULL coarse values sort after every number.
_LAST_BUCKET = 2 ** 62


def ordered_offsets(
    df: DataFrame,
    keys: Sequence[str],
    coarse: str,
    order: Sequence[Column],
    weight: Column | None = None,
    width: int = 4096,
    name: str = "position",
) -> DataFrame:
    """Add ``name``: the sum of ``weight`` (1 per row by default) over the
    rows of the same ``keys`` that come before this row.

    ``order`` must start with ``coarse`` ascending, NULLs last; the rest of
    ``order`` breaks ties.  With the default weight, ``name`` is the 0-based
    row position.  Rows that are equal in every order column take
    consecutive positions in an arbitrary order.
    """
    w = weight if weight is not None else F.lit(1)
    return ordered_offsets_many(df, keys, coarse, order, {name: w}, width).drop("_rows")


def ordered_offsets_many(
    df: DataFrame,
    keys: Sequence[str],
    coarse: str,
    order: Sequence[Column],
    weights: dict[str, Column],
    width: int = 4096,
    rows: str = "_rows",
) -> DataFrame:
    """:func:`ordered_offsets` for several weights in one pass: one output
    column per entry of ``weights`` (name -> weight), all from the same
    shuffle and the same windows.  ``rows`` names a column with the number of
    rows that have the same ``keys``."""
    keys = list(keys)
    names = list(weights)
    bucket = F.when(F.col(coarse).isNull(), F.lit(_LAST_BUCKET)).otherwise(
        (F.col(coarse) - F.pmod(F.col(coarse), F.lit(width))) / F.lit(width)
    ).cast("long")
    d = df.withColumn("_bucket", bucket)
    for i, n in enumerate(names):
        d = d.withColumn(f"_w{i}", weights[n].cast("long"))
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    whole_bucket = Window.partitionBy(*keys, "_bucket")
    zero = F.lit(0).cast("long")
    for i in range(len(names)):
        d = (d.withColumn(f"_before{i}", F.coalesce(
                F.sum(f"_w{i}").over(in_bucket.rowsBetween(Window.unboundedPreceding, -1)), zero))
              .withColumn(f"_total{i}", F.sum(f"_w{i}").over(whole_bucket)))
    totals = d.groupBy(*keys, "_bucket").agg(
        F.count(F.lit(1)).alias("_count"), *[F.max(f"_total{i}").alias(f"_total{i}") for i in range(len(names))])
    by_key = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_bucket", F.sum("_count").over(Window.partitionBy(*keys)).alias(rows), *[
        F.coalesce(F.sum(f"_total{i}").over(by_key), zero).alias(f"_offset{i}")
        for i in range(len(names))])
    out = d.join(offsets, on=[*keys, "_bucket"], how="inner")
    for i, n in enumerate(names):
        out = out.withColumn(n, F.col(f"_offset{i}") + F.col(f"_before{i}"))
    drop = ["_bucket"] + [f"_{p}{i}" for i in range(len(names))
                          for p in ("w", "before", "total", "offset")]
    return out.drop(*drop)


def global_positions(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``.

    ``row_number()`` over an unpartitioned window runs in one task.  Here
    the rows are range-partitioned and sorted by Spark, each row records
    its partition and a per-partition increasing id, and the result is
    checkpointed so those numbers are fixed.  Per-partition counts (one row
    per partition, so the broadcast is bounded by the partition count) give
    each partition's offset.
    """
    tagged = df.orderBy(*order).select(
        "*", F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mid"))
    checkpoint_dir(df.sparkSession)
    fixed = tagged.checkpoint(eager=True)
    counts = fixed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"),
                                        F.min("_mid").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", "_first", F.coalesce(
        F.sum("_n").over(before), F.lit(0).cast("long")).alias("_offset"))
    out = fixed.join(F.broadcast(offsets), "_part")
    return out.withColumn(name, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1)
                          .cast("long")).drop("_part", "_mid", "_first", "_offset")
