"""Distributed ranks, running totals and exact quantiles.

A window partitioned only by a class or a model version puts a large share
of all rows in one task.  These helpers rank or accumulate in ordered
buckets instead: each bucket is ordered inside its own partition, and a small
per-bucket table supplies how many rows, or how much weight, precede the bucket.
There are a few buckets for each shuffle partition, so a bucket stays as small as
a partition is meant to be.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(xs) -> list[Column]:
    return [F.col(x) if isinstance(x, str) else x for x in xs]


def bucket_levels(df: DataFrame) -> int:
    """log2 of the number of ordered buckets for rows: at least four for each shuffle partition."""
    return (4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length()


def bucketed_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    bucket_cols: Sequence[tuple[str, bool]],
    order_cols: Sequence[Column],
    out: str = "rank",
) -> DataFrame:
    """1-based position of each row within `group_cols` by `order_cols`.

    `bucket_cols` are (column, descending) pairs whose values are monotone with
    `order_cols`: every row of an earlier bucket sorts before every row of a
    later one.  Rows are numbered inside (group, bucket) partitions and shifted
    by the rows of earlier buckets.
    """
    group_cols = list(group_cols)
    bnames = [b for b, _ in bucket_cols]
    border = [F.col(b).desc() if desc else F.col(b).asc() for b, desc in bucket_cols]
    totals = df.groupBy(*group_cols, *bnames).agg(F.count(F.lit(1)).alias("_bn"))
    w = Window.partitionBy(*group_cols).orderBy(*border).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_boff", F.coalesce(F.sum("_bn").over(w), F.lit(0))).drop("_bn")
    inner = Window.partitionBy(*group_cols, *bnames).orderBy(*order_cols)
    ranked = df.join(offsets, [*group_cols, *bnames], "left")
    return ranked.withColumn(out, (F.col("_boff") + F.row_number().over(inner)).cast("long")).drop("_boff")


def with_ordered_bucket(df: DataFrame, value_col: str, bounds_col: str, levels: int, out: str) -> DataFrame:
    """Add `out`, the number of sorted cuts in `bounds_col` that are <= `value_col`.

    `bounds_col` holds 2^levels - 1 sorted cuts.  The search is a binary
    lifting unrolled into `levels` projections of built-in expressions, so
    each row costs `levels` comparisons.
    """
    df = df.withColumn(out, F.lit(0))
    for step in reversed(range(levels)):
        jump = 1 << step
        probe = F.element_at(F.col(bounds_col), F.col(out) + F.lit(jump))
        df = df.withColumn(out, F.when(probe <= F.col(value_col), F.col(out) + F.lit(jump)).otherwise(F.col(out)))
    return df


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    qs: Sequence[float],
    levels: int | None = None,
    accuracy: int = 10000,
) -> DataFrame:
    """Exact linearly interpolated quantiles of `value_col` per group.

    Quantile q sits at 0-based position q x (n - 1) among the n non-null
    values, interpolated between the neighbouring order statistics.  Values
    are first reduced to (value, count) pairs; approximate quantiles of the
    distinct values cut them into 2^levels ordered buckets, each ranked in its
    own partition.  Groups must be few, as columns or model versions are: their
    cuts are broadcast.  Output: the group columns, `n` and one column `q<i>` per
    requested quantile.
    """
    if not group_cols:
        out = exact_quantiles(df.withColumn("_all", F.lit(0)), ["_all"], value_col, qs, levels, accuracy)
        return out.drop("_all")
    group_cols, levels = list(group_cols), levels or bucket_levels(df)
    nb = 1 << levels
    vals = df.select(*group_cols, F.col(value_col).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    vals = vals.filter(~F.isnan("_v"))
    distinct = vals.groupBy(*group_cols, "_v").agg(F.count(F.lit(1)).alias("_c"))
    cuts = [i / nb for i in range(1, nb)]
    stats = distinct.groupBy(*group_cols).agg(
        F.sum("_c").alias("_n"),
        F.percentile_approx("_v", cuts, max(accuracy, 10 * nb)).alias("_cuts"),
    )
    with_b = distinct.join(F.broadcast(stats.select(*group_cols, "_cuts")), group_cols, "left")
    with_b = with_ordered_bucket(with_b, "_v", "_cuts", levels, "_qb").drop("_cuts")
    totals = with_b.groupBy(*group_cols, "_qb").agg(F.sum("_c").alias("_bc"))
    w = Window.partitionBy(*group_cols).orderBy("_qb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_boff", F.coalesce(F.sum("_bc").over(w), F.lit(0))).drop("_bc")
    inner = Window.partitionBy(*group_cols, "_qb").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    cum = (
        with_b.join(F.broadcast(offsets), [*group_cols, "_qb"], "left")
        .withColumn("_hi", F.col("_boff") + F.sum("_c").over(inner))
        .withColumn("_lo", F.col("_hi") - F.col("_c"))
        .join(F.broadcast(stats.select(*group_cols, "_n")), group_cols, "left")
    )
    aggs = []
    for i, q in enumerate(qs):
        pos = F.lit(float(q)) * (F.col("_n") - 1).cast("double")
        j_lo = F.floor(pos)
        j_hi = F.ceil(pos)
        aggs.append(F.max(F.when((F.col("_lo") <= j_lo) & (j_lo < F.col("_hi")), F.col("_v"))).alias(f"_lo{i}"))
        aggs.append(F.max(F.when((F.col("_lo") <= j_hi) & (j_hi < F.col("_hi")), F.col("_v"))).alias(f"_hi{i}"))
        aggs.append(F.first(pos - j_lo).alias(f"_f{i}"))
    picked = cum.groupBy(*group_cols).agg(F.first("_n").alias("n"), *aggs)
    outs = [
        (F.col(f"_lo{i}") + F.col(f"_f{i}") * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).alias(f"q{i}")
        for i in range(len(qs))
    ]
    return picked.select(*group_cols, "n", *outs)


def descending_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    score_col: str,
    weight_cols: Sequence[str],
    levels: int | None = None,
) -> DataFrame:
    """Running sums of `weight_cols` over scores at or above each score.

    `df` holds one row per (group, distinct score) with its weights.  For
    every row the output adds `cum_<w>`, the total weight of all rows of the
    group whose score is >= this row's score.  Scores are cut into ordered
    buckets by approximate quantiles so no group lands in one task.  Groups must
    be few: their cuts are broadcast.
    """
    group_cols, levels = list(group_cols), levels or bucket_levels(df)
    nb = 1 << levels
    cuts = [i / nb for i in range(1, nb)]
    stats = df.groupBy(*group_cols).agg(F.percentile_approx(score_col, cuts, max(10000, 10 * nb)).alias("_cuts"))
    with_b = with_ordered_bucket(df.join(F.broadcast(stats), group_cols, "left"), score_col, "_cuts", levels, "_qb").drop("_cuts")
    totals = with_b.groupBy(*group_cols, "_qb").agg(*[F.sum(w).alias(f"_bt_{w}") for w in weight_cols])
    w_after = Window.partitionBy(*group_cols).orderBy(F.desc("_qb")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group_cols,
        "_qb",
        *[F.coalesce(F.sum(f"_bt_{w}").over(w_after), F.lit(0)).alias(f"_off_{w}") for w in weight_cols],
    )
    inner = Window.partitionBy(*group_cols, "_qb").orderBy(F.desc(score_col)).rowsBetween(Window.unboundedPreceding, 0)
    out = with_b.join(F.broadcast(offsets), [*group_cols, "_qb"], "left")
    out = out.withColumns({f"cum_{w}": F.col(f"_off_{w}") + F.sum(w).over(inner) for w in weight_cols})
    return out.drop("_qb", *[f"_off_{w}" for w in weight_cols])
