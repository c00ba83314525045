"""Order-dependent steps that stay parallel when one key holds most rows.

Both helpers cut the ordering column into fixed-width ranges ("buckets").
Because the ordering column is unique, a bucket never holds more than
``width`` rows, so no task receives an unbounded group, and the per-bucket
summaries that carry state from one bucket to the next are tiny.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_WIDTH = 1 << 20


def _bucket(order_col: str, width: int) -> Column:
    return F.floor(F.col(order_col) / F.lit(width)).cast("long")


def rank_by(df: DataFrame, order_col: str, rank_col: str = "rank", width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add the 1-based position of each row in ascending ``order_col`` (unique, not NULL).

    Equivalent to a global ``row_number`` but computed as per-bucket counts,
    their running sum over the small bucket table, and a ``row_number`` inside
    each bucket.  The result does not depend on how the input is partitioned.
    """
    b = "__rank_bucket"
    with_bucket = df.withColumn(b, _bucket(order_col, width))
    counts = with_bucket.groupBy(b).agg(F.count(F.lit(1)).alias("__n"))
    # One row per non-empty bucket, so this ordering runs over a table whose size
    # is bounded by (range of order_col) / width, not by the data.
    offsets = counts.select(
        b,
        F.coalesce(
            F.sum("__n").over(Window.orderBy(b).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("__offset"),
    )
    inner = F.row_number().over(Window.partitionBy(b).orderBy(order_col))
    return (
        with_bucket.join(offsets, b)
        .withColumn(rank_col, (F.col("__offset") + inner).cast("long"))
        .drop(b, "__offset")
    )


def previous_in_group(df: DataFrame, key: str, order_col: str, value: str, out_col: str,
                      width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add ``value`` of the previous row of the same ``key`` in ``order_col`` order (a skew-safe ``lag``).

    Inside a (key, bucket) the previous value is a plain ``lag``; the first row
    of a bucket takes the last value of the nearest earlier non-empty bucket of
    its key, found on a summary with one row per (key, bucket).
    """
    b = "__prev_bucket"
    with_bucket = df.withColumn(b, _bucket(order_col, width))
    inner = F.lag(value).over(Window.partitionBy(key, b).orderBy(order_col))
    first = F.row_number().over(Window.partitionBy(key, b).orderBy(order_col)) == 1
    lagged = with_bucket.withColumn("__lag", inner).withColumn("__first", first)
    last_per_bucket = with_bucket.groupBy(key, b).agg(F.max_by(F.col(value), F.col(order_col)).alias("__last"))
    carry = last_per_bucket.select(
        key, b, F.lag("__last").over(Window.partitionBy(key).orderBy(b)).alias("__carry")
    )
    return (
        lagged.join(carry, [key, b], "left")
        .withColumn(out_col, F.when(F.col("__first"), F.col("__carry")).otherwise(F.col("__lag")))
        .drop(b, "__lag", "__first", "__carry")
    )


def running_max_before(df: DataFrame, key: str, order_col: str, value: str, out_col: str,
                       width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add the maximum of ``value`` over earlier rows of the same ``key`` (NULLs ignored)."""
    b = "__max_bucket"
    with_bucket = df.withColumn(b, _bucket(order_col, width))
    inner = F.max(value).over(
        Window.partitionBy(key, b).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    )
    summary = with_bucket.groupBy(key, b).agg(F.max(value).alias("__bmax"))
    carry = summary.select(
        key, b,
        F.max("__bmax").over(
            Window.partitionBy(key).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
        ).alias("__carry"),
    )
    return (
        with_bucket.withColumn("__inner", inner)
        .join(carry, [key, b], "left")
        .withColumn(out_col, F.greatest(F.col("__inner"), F.col("__carry")))
        .drop(b, "__inner", "__carry")
    )


def first_per_key(df: DataFrame, keys: list[str], order_col: str, flag_col: str) -> DataFrame:
    """Flag the row with the smallest ``order_col`` of each key.

    The minimum is a partial (map-side) aggregate, and rows meet it on
    (key, order value), which is unique, so a hot key is spread over tasks.
    """
    firsts = df.groupBy(*keys).agg(F.min(order_col).alias("__first")).withColumn("__hit", F.lit(True))
    cond = [df[k].eqNullSafe(firsts[k]) for k in keys] + [df[order_col] == firsts["__first"]]
    return (
        df.join(firsts, cond, "left")
        .select(df["*"], F.coalesce(F.col("__hit"), F.lit(False)).alias(flag_col))
    )
