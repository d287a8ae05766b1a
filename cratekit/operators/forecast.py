"""Per-key linear trend forecasts over calendar months."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cratekit.functions.dates import month_index


#: Calendar months that ``recent_mean`` covers at most.
RECENT_MONTHS = 12


def monthly_trend_forecast(monthly: DataFrame, key: str, value: str, history_months: int | None = None) -> DataFrame:
    """Forecast next month's ``value`` per ``key`` from ``yyyy-MM`` rows.

    ``monthly`` has ``key``, ``year_month`` and ``value``, one row per key
    and month. Each key is laid on a full calendar ending at the last month
    of the whole input (missing months count 0), from the key's first month
    or, if given, over the last ``history_months`` at most. A least-squares
    line is fitted per key from sums of x, y, xy and x^2 (plain aggregates,
    combined map-side) and extended one month; negative forecasts become 0.
    Returns ``key``, ``forecast_month``, ``history_months``, ``recent_mean``
    (over the last ``RECENT_MONTHS`` of these months) and ``forecast``.
    """
    indexed = monthly.filter(F.col("year_month").isNotNull()).select(
        key, month_index(F.col("year_month")).alias("m"), F.col(value).cast("double").alias("y")
    )
    per_key = indexed.groupBy(key).agg(F.min("m").alias("first_m"), F.max("m").alias("_own_last"))
    # One row per key; the last month overall is a max over them.
    bounded = per_key.select(key, "first_m", F.max("_own_last").over(Window.partitionBy()).alias("last_m"))
    start = F.col("first_m")
    if history_months is not None:
        start = F.greatest(start, F.col("last_m") - history_months + 1)
    spans = bounded.select(
        key,
        F.explode(F.sequence(start, F.col("last_m"))).alias("m"),
        "last_m",
    )
    grid = spans.join(indexed, [key, "m"], "left").select(
        key, (F.col("m") - F.col("last_m")).cast("double").alias("x"), F.coalesce("y", F.lit(0.0)).alias("y"), "last_m"
    )
    fit = grid.groupBy(key, "last_m").agg(
        F.count("*").alias("n"),
        F.sum("x").alias("sx"),
        F.sum("y").alias("sy"),
        F.avg(F.when(F.col("x") > -RECENT_MONTHS, F.col("y"))).alias("recent_mean"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"),
    )
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(F.lit(0.0))
    intercept = (F.col("sy") - slope * F.col("sx")) / F.col("n")
    next_m = F.col("last_m") + 1
    next_month = F.format_string("%04d-%02d", F.floor((next_m - 1) / 12), (next_m - 1) % 12 + 1)
    return fit.select(
        key,
        next_month.alias("forecast_month"),
        F.col("n").cast("int").alias("history_months"),
        "recent_mean",
        F.greatest(intercept + slope * F.lit(1.0), F.lit(0.0)).alias("forecast"),
    )
