"""Exact medians per group without gathering a group into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cratekit.session import stored

_UNBOUNDED = Window.unboundedPreceding


def count_below(sorted_values: F.Column, value: F.Column, length: int) -> F.Column:
    """How many elements of an ascending array of ``length`` elements are
    below ``value``: a binary search written as a fold over power-of-two
    steps, so each row costs log2(length) comparisons."""
    steps = []
    step = 1
    while step <= length:
        steps.append(step)
        step *= 2
    steps.reverse()

    def advance(position: F.Column, jump: F.Column) -> F.Column:
        target = position + jump
        fits = (target <= F.size(sorted_values)) & (F.element_at(sorted_values, target) < value)
        return F.when(fits, target).otherwise(position)

    return F.aggregate(F.array(*[F.lit(s) for s in steps]), F.lit(0), advance)


def exact_median(df: DataFrame, groups: Sequence[str], value: str, out: str = "median", buckets: int = 256) -> DataFrame:
    """Median of ``value`` per group: the middle value, or the mean of the two
    middle values for an even count. Nulls are ignored. Exact.

    A distributed selection in two levels, so no task orders a whole group:

    1. values become a (group, value, count) histogram, combined map-side;
    2. a quantile sketch per group (bounded memory) gives ``buckets - 1`` cut
       points, and each histogram row gets the bucket its value falls in by
       binary search;
    3. bucket counts, a handful of rows per group, locate the buckets that
       hold the two middle ranks and the count before each;
    4. only those buckets are scanned in value order, each by its own task.

    The sketch only decides where to cut, so an inaccurate sketch makes a
    bucket larger, never the answer wrong; the cuts are stored once so every
    step, and every retried task, sees the same ones. Returns ``groups`` + ``n`` +
    ``out`` (the mean of two decimals keeps one more decimal place).
    """
    g = list(groups)
    values = df.filter(F.col(value).isNotNull()).select(*g, value)
    hist = values.groupBy(*g, value).agg(F.count("*").alias("_c"))
    probabilities = [i / buckets for i in range(1, buckets)]
    # Stored once: a sketch's cut points may depend on the order partial
    # results merge in, and both uses below must see the same cuts.
    cuts = stored(
        values.groupBy(*g).agg(F.percentile_approx(value, probabilities, 10_000).alias("_cuts"), F.count("*").alias("n")),
        "median_cuts",
    )
    located = hist.join(cuts, g).select(
        *g, value, "_c", "n", count_below(F.col("_cuts"), F.col(value), buckets - 1).alias("_b")
    )
    per_bucket = located.groupBy(*g, "n", "_b").agg(F.sum("_c").alias("_bc"))
    by_bucket = Window.partitionBy(*g).orderBy("_b").rowsBetween(_UNBOUNDED, -1)
    per_bucket = per_bucket.withColumn("_before", F.coalesce(F.sum("_bc").over(by_bucket), F.lit(0)))
    low_rank = F.floor((F.col("n") + 1) / 2)
    high_rank = F.floor(F.col("n") / 2) + 1

    def holds(rank):
        return (rank > F.col("_before")) & (rank <= F.col("_before") + F.col("_bc"))

    targets = per_bucket.filter(holds(low_rank) | holds(high_rank)).select(*g, "_b", "_before")
    inside = located.join(targets, [*g, "_b"])
    in_value_order = Window.partitionBy(*g, "_b").orderBy(value).rowsBetween(_UNBOUNDED, Window.currentRow)
    ranked = inside.withColumn("_cum", F.col("_before") + F.sum("_c").over(in_value_order))
    picked = ranked.groupBy(*g, "n").agg(
        F.min(F.when(F.col("_cum") >= low_rank, F.col(value))).alias("_lo"),
        F.min(F.when(F.col("_cum") >= high_rank, F.col(value))).alias("_hi"),
    )
    return picked.select(*g, "n", ((F.col("_lo") + F.col("_hi")) / F.lit(2)).alias(out))
