"""Sales-owner reports: plastic volume, rolling performance, teams and names."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cratekit.functions.dates import day_or_today, month_index, year_month
from cratekit.functions.owners import bare_comma_list, owner_list
from cratekit.functions.text import canonical_name
from cratekit.operators.components import connected_components
from cratekit.operators.forecast import monthly_trend_forecast
from cratekit.plans.orders import current_orders, with_order_date
from cratekit.sources.tables import crate_orders

TRAINING_AS_OF = dt.date(2026, 7, 1)


# ------------------------------------------------------- plastic volume


def owner_crate_rows(orders: DataFrame, crate_type: str = "Plastic", trim: bool = False) -> DataFrame:
    """One row per order row of ``crate_type`` and owner piece (bare-comma split).

    The crate filter comes first, so it reaches the Parquet scan.
    """
    kept = with_order_date(orders.filter(F.col("crate_type") == crate_type))
    return kept.select(
        "order_id",
        "order_date",
        F.explode(bare_comma_list(F.col("salesowners"), trim)).alias("salesowner"),
    )


def owner_training_need(
    orders: DataFrame, as_of: dt.date | None = None, days: int = 365, crate_type: str = "Plastic", trim: bool = False
) -> DataFrame:
    """Orders of ``crate_type`` per owner over the ``days`` up to ``as_of``
    (today by default) with no upper bound, fewest first."""
    rows = owner_crate_rows(orders, crate_type, trim)
    recent = rows.filter(F.col("order_date") >= F.date_sub(day_or_today(as_of), days))
    return (
        recent.groupBy("salesowner")
        .agg(F.count("order_id").alias("order_count"))
        .orderBy(F.col("order_count").asc(), F.col("salesowner").asc())
    )


def owner_monthly_orders(orders: DataFrame, crate_type: str = "Plastic", trim: bool = False) -> DataFrame:
    """Orders of ``crate_type`` per owner and month; an unparsed date is a null month."""
    rows = owner_crate_rows(orders, crate_type, trim)
    return rows.groupBy("salesowner", year_month(F.col("order_date")).alias("year_month")).agg(
        F.count("order_id").alias("monthly_order_count")
    )


def owner_rolling_orders(monthly: DataFrame, periods: int = 3) -> DataFrame:
    """Sum of an owner's monthly row and the ``periods - 1`` rows before it,
    months with sales only, however far apart; the null month sorts first.

    The window runs on monthly aggregates: one row per owner and month.
    """
    frame = (
        Window.partitionBy("salesowner")
        .orderBy(F.col("year_month").asc_nulls_first())
        .rowsBetween(1 - periods, Window.currentRow)
    )
    return monthly.select("*", F.sum("monthly_order_count").over(frame).alias("rolling_3_months_sales"))


def owner_rolling_orders_calendar(monthly: DataFrame, periods: int = 3) -> DataFrame:
    """Sum over the row's calendar month and the ``periods - 1`` months
    before it; months without sales add nothing; null months dropped."""
    dated = monthly.filter(F.col("year_month").isNotNull()).withColumn("_m", month_index(F.col("year_month")))
    frame = Window.partitionBy("salesowner").orderBy("_m").rangeBetween(1 - periods, Window.currentRow)
    return dated.select(
        "salesowner", "year_month", "monthly_order_count", F.sum("monthly_order_count").over(frame).alias("rolling_3_months_sales")
    )


def top_rolling_performers(rolling: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` (owner, month) rows with the largest rolling sum; a global top-k."""
    return rolling.orderBy(
        F.col("rolling_3_months_sales").desc(), F.col("salesowner").asc(), F.col("year_month").asc_nulls_first()
    ).limit(k)


def monthly_owner_ranking(monthly: DataFrame) -> DataFrame:
    """Dense rank of owners within each month by monthly orders."""
    dated = monthly.filter(F.col("year_month").isNotNull())
    by_month = Window.partitionBy("year_month").orderBy(F.col("monthly_order_count").desc())
    return dated.select(
        "year_month", "salesowner", "monthly_order_count", F.dense_rank().over(by_month).cast("int").alias("month_rank")
    )


# ---------------------------------------------------- teams and reach


def current_owner_lists(orders: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Current orders with ``owners``: the trimmed, non-empty owner pieces in order.

    Carries company and crate type, plus any ``extra`` raw columns.
    """
    current = current_orders(orders, ["salesowners", "company_id", "crate_type", *extra])
    return current.select("*", owner_list(F.col("salesowners")).alias("owners"))


def owner_position_counts(orders: DataFrame) -> DataFrame:
    lists = current_owner_lists(orders)
    placed = lists.select(F.posexplode("owners").alias("pos", "salesowner"))
    return placed.groupBy("salesowner").agg(
        F.count_if(F.col("pos") == 0).alias("first"),
        F.count_if(F.col("pos") == 1).alias("second"),
        F.count_if(F.col("pos") == 2).alias("third"),
        F.count_if(F.col("pos") >= 3).alias("later"),
    )


def owner_company_reach(orders: DataFrame) -> DataFrame:
    """Distinct companies and orders per owner on current orders."""
    lists = current_owner_lists(orders)
    pairs = lists.select("company_id", F.explode(F.array_distinct("owners")).alias("salesowner"))
    return pairs.groupBy("salesowner").agg(
        F.countDistinct("company_id").alias("companies"), F.count("*").alias("orders")
    )


def approx_companies_per_owner(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct companies per owner; fixed memory per owner."""
    lists = current_owner_lists(orders)
    pairs = lists.select("company_id", F.explode("owners").alias("salesowner"))
    return pairs.groupBy("salesowner").agg(
        F.approx_count_distinct("company_id", rsd).cast("double").alias("approx_companies")
    )


def approx_top_owners(orders: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Owners named on at least ``min_share`` of all owner mentions.

    Mentions are counted with map-side combine, one counter per owner and
    task, so even the most frequent owner never meets in one place before the
    final merge; the counts are exact, which is within any tolerance.
    """
    mentions = current_owner_lists(orders).select(F.explode("owners").alias("salesowner"))
    counts = mentions.groupBy("salesowner").agg(F.count("*").alias("n"))
    # One row per owner: the total is a sum over aggregated rows.
    total = F.sum("n").over(Window.partitionBy())
    return (
        counts.select("salesowner", "n", total.alias("_total"))
        .filter(F.col("n") >= F.lit(min_share) * F.col("_total"))
        .select("salesowner", F.col("n").cast("double").alias("approx_count"))
    )


def owner_copairs(orders: DataFrame) -> DataFrame:
    """Unordered pairs of distinct owners listed on the same current order.

    Orders are first counted per distinct owner set (map-side combined), so
    the pairs of a team that appears on many orders are built once and
    weighted by its order count. Pairs come from each set's own names with
    array functions inside the row; no join or per-group gathering.
    """
    lists = current_owner_lists(orders).select(F.array_sort(F.array_distinct("owners")).alias("o"))
    teams = lists.filter(F.size("o") > 1).groupBy("o").agg(F.count("*").alias("_orders"))
    pairs = F.flatten(
        F.transform(
            F.col("o"),
            lambda a, i: F.transform(
                F.slice(F.col("o"), i + 2, F.greatest(F.size(F.col("o")) - i - 1, F.lit(0))),
                lambda b: F.struct(a.alias("owner_a"), b.alias("owner_b")),
            ),
        )
    )
    return (
        teams.select(F.explode(pairs).alias("p"), "_orders")
        .groupBy(F.col("p.owner_a").alias("owner_a"), F.col("p.owner_b").alias("owner_b"))
        .agg(F.sum("_orders").alias("shared_orders"))
    )


def owner_team_size_mix(orders: DataFrame) -> DataFrame:
    lists = current_owner_lists(orders)
    return lists.groupBy("crate_type", F.size("owners").cast("int").alias("team_size")).agg(F.count("*").alias("orders"))


def owner_collaboration_groups(orders: DataFrame) -> DataFrame:
    """Owners connected through shared current orders, transitively.

    Each distinct owner set links its owners to the set's smallest owner (a
    star, not all pairs); connected components then merge the stars.
    """
    teams = current_owner_lists(orders).filter(F.size("owners") > 0).select(F.array_distinct("owners").alias("team"))
    teams = teams.distinct()
    nodes = teams.select(F.explode("team").alias("node")).distinct()
    edges = teams.select(F.explode("team").alias("a"), F.array_min("team").alias("b")).filter(F.col("a") != F.col("b"))
    groups = connected_components(edges.distinct(), nodes)
    size = F.count("*").over(Window.partitionBy("component"))
    return groups.select(
        F.col("node").alias("salesowner"), F.col("component").alias("group_id"), size.alias("group_size")
    )


def owner_handovers(orders: DataFrame) -> DataFrame:
    """Quarters in which a company's leading main owner changed.

    On current orders with a company, a parsed date and an owner, the main
    owner is the first listed. Per company and calendar quarter
    (``yyyy-Qn``) the leading owner is the main owner of most orders (ties:
    smallest name). One row per quarter whose leading owner differs from the
    company's previous quarter with orders: ``previous_owner``,
    ``new_owner``, the quarter's ``orders`` and ``new_owner_orders``. The
    ordered steps run over (company, quarter) rows, never over raw orders.
    """
    lists = with_order_date(current_owner_lists(orders, ("date",)).select("order_id", "company_id", "date", "owners"))
    mains = lists.filter(
        F.col("company_id").isNotNull() & F.col("order_date").isNotNull() & (F.size("owners") > 0)
    ).select(
        "company_id",
        F.format_string("%d-Q%d", F.year("order_date"), F.quarter("order_date")).alias("quarter"),
        F.col("owners")[0].alias("main_owner"),
    )
    per_owner = mains.groupBy("company_id", "quarter", "main_owner").agg(F.count("*").alias("n"))
    in_quarter = Window.partitionBy("company_id", "quarter")
    ranked = per_owner.select(
        "*",
        F.row_number().over(in_quarter.orderBy(F.col("n").desc(), F.col("main_owner").asc())).alias("_r"),
        F.sum("n").over(in_quarter).alias("orders"),
    )
    leaders = ranked.filter(F.col("_r") == 1)
    by_quarter = Window.partitionBy("company_id").orderBy("quarter")
    changes = leaders.select(
        "company_id",
        "quarter",
        F.lag("main_owner").over(by_quarter).alias("previous_owner"),
        F.col("main_owner").alias("new_owner"),
        "orders",
        F.col("n").alias("new_owner_orders"),
    )
    return changes.filter(F.col("previous_owner").isNotNull() & (F.col("previous_owner") != F.col("new_owner")))


def owner_name_variants(orders: DataFrame) -> DataFrame:
    """Owner spellings that differ only in case, blanks or Unicode form.

    Pieces are counted first; the canonical form is computed on distinct
    pieces only, then grouped.
    """
    pieces = orders.select(F.explode(bare_comma_list(F.col("salesowners"))).alias("variant")).filter(F.col("variant") != "")
    counted = pieces.groupBy("variant").agg(F.count("*").alias("occurrences"))
    canon = counted.withColumn("canonical", canonical_name(F.col("variant")))
    spread = F.count("*").over(Window.partitionBy("canonical"))
    return canon.select("canonical", "variant", "occurrences", spread.alias("_n")).filter(F.col("_n") >= 2).drop("_n")


def plastic_demand_forecast(orders: DataFrame, history_months: int | None = None) -> DataFrame:
    """Next month's plastic orders per trimmed owner from a least-squares trend
    over all months, or the last ``history_months`` if given, with the recent
    mean as a simpler baseline (see :func:`monthly_trend_forecast`)."""
    monthly = owner_monthly_orders(orders, trim=True)
    forecast = monthly_trend_forecast(monthly, "salesowner", "monthly_order_count", history_months)
    return forecast.withColumnRenamed("forecast", "forecast_orders")


# --------------------------------------------------------------- jobs


def owner_training_need_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return owner_training_need(crate_orders(spark, tables_dir), as_of=TRAINING_AS_OF)


def owner_training_need_trimmed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return owner_training_need(crate_orders(spark, tables_dir), as_of=TRAINING_AS_OF, trim=True)


def owner_monthly_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return owner_monthly_orders(crate_orders(spark, tables_dir))


def owner_monthly_orders_trimmed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return owner_monthly_orders(crate_orders(spark, tables_dir), trim=True)


def owner_rolling_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return owner_rolling_orders(owner_monthly_orders(crate_orders(spark, tables_dir)))


def owner_rolling_orders_calendar_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return owner_rolling_orders_calendar(owner_monthly_orders(crate_orders(spark, tables_dir), trim=True))


def top_rolling_performers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_rolling_performers(owner_rolling_orders(owner_monthly_orders(crate_orders(spark, tables_dir))))


def monthly_owner_ranking_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_owner_ranking(owner_monthly_orders(crate_orders(spark, tables_dir), trim=True))


def owner_position_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return owner_position_counts(crate_orders(spark, tables_dir))


def owner_company_reach_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return owner_company_reach(crate_orders(spark, tables_dir))


def approx_companies_per_owner_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_companies_per_owner(crate_orders(spark, tables_dir))


def approx_top_owners_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_top_owners(crate_orders(spark, tables_dir))


def owner_copairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return owner_copairs(crate_orders(spark, tables_dir))


def owner_team_size_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return owner_team_size_mix(crate_orders(spark, tables_dir))


def owner_collaboration_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return owner_collaboration_groups(crate_orders(spark, tables_dir))


def owner_name_variants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return owner_name_variants(crate_orders(spark, tables_dir))


def plastic_demand_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plastic_demand_forecast(crate_orders(spark, tables_dir))


def owner_handovers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return owner_handovers(crate_orders(spark, tables_dir))
