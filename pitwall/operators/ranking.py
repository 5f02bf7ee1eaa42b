"""Ranking with ties (``rank()``: ties share a rank and leave a gap).

A plain window ``rank() OVER (PARTITION BY g ORDER BY v)`` sends each group to
one task, and a window without ``PARTITION BY`` sends every row to one task.
``rank`` avoids both when asked to: rows are first split into value ranges
(buckets) whose bounds come from ``percentile_approx``, ranked inside their
bucket, and shifted by the number of rows in the buckets ahead.  Equal values
always fall in the same bucket, so the result equals the plain window's.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "__bucket"
_OFFSET = "__offset"


def _order(col: str, descending: bool) -> Column:
    return F.desc_nulls_last(col) if descending else F.asc_nulls_last(col)


def rank(
    df: DataFrame,
    order: Sequence[tuple[str, bool]],
    alias: str = "rank",
    partition: Sequence[str] = (),
    buckets: int | None = None,
) -> DataFrame:
    """Add ``alias`` = 1 + number of rows of the same partition ranked strictly ahead.

    ``order`` lists ``(column, descending)`` pairs; NULLs rank last.  With
    ``buckets`` set, a hot partition (or the whole table when ``partition`` is
    empty) is split into that many value ranges of its first order column.
    """
    order_cols = [_order(c, d) for c, d in order]
    if not buckets:
        w = Window.partitionBy(*partition).orderBy(*order_cols) if partition else Window.orderBy(*order_cols)
        return df.withColumn(alias, F.rank().over(w))

    first, descending = order[0]
    key = F.col(first).cast("double")
    quantiles = [i / buckets for i in range(1, buckets)]
    if partition:
        bounds = df.groupBy(*partition).agg(F.percentile_approx(key, quantiles, 10000).alias("__bounds"))
        with_bounds = _join_null_safe(df, bounds, partition)
        bounds_col = F.col("__bounds")
    else:
        # At most `buckets - 1` values reach the driver, whatever the row count.
        values = df.agg(F.percentile_approx(key, quantiles, 10000)).first()[0] or []
        with_bounds = df
        bounds_col = F.array(*[F.lit(float(v)) for v in sorted(set(values))]) if values else F.array().cast("array<double>")
    if descending:
        ahead = F.size(F.filter(bounds_col, lambda b: b > key))
    else:
        ahead = F.size(F.filter(bounds_col, lambda b: b < key))
    bucket = F.when(F.col(first).isNull(), F.lit(buckets + 1)).otherwise(ahead)
    tagged = with_bounds.withColumn(_BUCKET, bucket)
    if "__bounds" in tagged.columns:
        tagged = tagged.drop("__bounds")

    sizes = tagged.groupBy(*partition, _BUCKET).count()
    w_sizes = (Window.partitionBy(*partition) if partition else Window).orderBy(_BUCKET)
    w_sizes = w_sizes.rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn(_OFFSET, F.coalesce(F.sum("count").over(w_sizes), F.lit(0))).drop("count")
    within = Window.partitionBy(*partition, _BUCKET).orderBy(*order_cols)
    ranked = tagged.withColumn(alias, F.rank().over(within))
    return (
        _join_null_safe(ranked, offsets, [*partition, _BUCKET])
        .withColumn(alias, (F.col(alias) + F.col(_OFFSET)).cast("int"))
        .drop(_BUCKET, _OFFSET)
    )


def _join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join on keys where NULL matches NULL (a NULL group is a group too)."""
    renamed = right.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        part = F.col(k).eqNullSafe(F.col(f"__r_{k}"))
        cond = part if cond is None else cond & part
    return left.join(renamed, cond, "left").drop(*[f"__r_{k}" for k in keys])


def top_k_with_ties(ranked: DataFrame, rank_col: str, k: int) -> DataFrame:
    """Rows ranked ``<= k``; ties at the boundary can return more than k rows."""
    return ranked.filter(F.col(rank_col) <= k)
