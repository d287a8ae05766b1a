"""Company reports: rosters, name spellings, identities, activity and value."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cratekit.functions.dates import day_or_today, quarter_index, quarter_name, year_month
from cratekit.functions.owners import comma_space_list
from cratekit.functions.text import canonical_name
from cratekit.operators.components import connected_components
from cratekit.operators.quantiles import exact_median
from cratekit.plans.invoices import invoiced_current_orders
from cratekit.plans.orders import CRATE_TYPES, all_contacts, current_orders, with_order_date
from cratekit.session import stored
from cratekit.sources.tables import crate_orders, invoice_documents

DORMANT_AS_OF = dt.date(2026, 7, 1)


def company_sales_owners(orders: DataFrame) -> DataFrame:
    """Distinct owners per (company id, name), binary-sorted and joined by comma-space.

    Pieces are de-duplicated per company before they are gathered, so a
    company's list is bounded by its distinct owners, not its orders.
    """
    pieces = orders.select("company_id", "company_name", F.explode(comma_space_list(F.col("salesowners"))).alias("owner"))
    distinct = pieces.filter(F.col("owner").isNotNull() & (F.col("owner") != "")).distinct()
    return distinct.groupBy("company_id", "company_name").agg(
        F.concat_ws(", ", F.array_sort(F.collect_list("owner"))).alias("list_salesowners")
    )


def current_company_orders(orders: DataFrame) -> DataFrame:
    """Current orders with a company id and a parsed ``order_date``."""
    needed = ["date", "company_id", "company_name", "crate_type"]
    return with_order_date(current_orders(orders, needed)).filter(F.col("company_id").isNotNull())


def company_name_variants(orders: DataFrame) -> DataFrame:
    """Company ids with two or more name spellings, with each spelling's order count."""
    pairs = current_company_orders(orders).groupBy("company_id", "company_name").agg(F.count("*").alias("orders"))
    # One row per (id, spelling): a company's window holds its spellings only.
    spellings = F.count("*").over(Window.partitionBy("company_id"))
    return pairs.select("company_id", "company_name", "orders", spellings.alias("spellings")).filter(
        F.col("spellings") >= 2
    )


def company_name_history(orders: DataFrame) -> DataFrame:
    """Periods in which one name spelling was in use, by order date.

    Orders are taken in (order_date, order_id) order per company; a period
    is a run of consecutive orders with the same name. No step orders a
    whole company in one task: orders are ranked within their (company,
    day), and days are ranked over per-company day summaries (a few
    hundred rows per company a year), so a company with a large share of
    the orders spreads over its days.
    """
    dated = current_company_orders(orders).filter(
        F.col("company_name").isNotNull() & F.col("order_date").isNotNull()
    ).select("company_id", "company_name", "order_date", "order_id")
    in_day = Window.partitionBy("company_id", "order_date").orderBy("order_id")
    ranked = dated.select(
        "*", F.lag("company_name").over(in_day).alias("_prev_in_day"), F.row_number().over(in_day).alias("_pos")
    )
    days = dated.groupBy("company_id", "order_date").agg(
        F.count("*").alias("_n"), F.max_by("company_name", "order_id").alias("_last_name")
    )
    by_day = Window.partitionBy("company_id").orderBy("order_date")
    days = days.select(
        "company_id",
        "order_date",
        F.lag("_last_name").over(by_day).alias("_prev_day_last"),
        F.coalesce(F.sum("_n").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.sum("_n").over(Window.partitionBy("company_id")).alias("_total"),
    )
    placed = ranked.join(days, ["company_id", "order_date"])
    previous = F.when(F.col("_pos") > 1, F.col("_prev_in_day")).otherwise(F.col("_prev_day_last"))
    starts = placed.filter(previous.isNull() | (previous != F.col("company_name"))).select(
        "company_id", "company_name", "order_date", (F.col("_before") + F.col("_pos")).alias("_rank"), "_total"
    )
    # The next period starts later the same day, or on the next day with a start.
    starts_in_day = Window.partitionBy("company_id", "order_date").orderBy("_rank")
    starts = starts.withColumns(
        {"_next_same_day": F.lead("_rank").over(starts_in_day), "_turn": F.row_number().over(starts_in_day)}
    )
    start_days = starts.groupBy("company_id", "order_date").agg(F.min("_rank").alias("_first"), F.count("*").alias("_starts"))
    next_day = Window.partitionBy("company_id").orderBy("order_date")
    start_days = start_days.select(
        "company_id",
        "order_date",
        F.lead("_first").over(next_day).alias("_next_day_rank"),
        F.lead("order_date").over(next_day).alias("_next_day"),
        F.coalesce(F.sum("_starts").over(next_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_periods_before"),
    )
    linked = starts.join(start_days, ["company_id", "order_date"])
    same_day = F.col("_next_same_day").isNotNull()
    next_rank = F.when(same_day, F.col("_next_same_day")).otherwise(F.col("_next_day_rank"))
    return linked.select(
        "company_id",
        (F.col("_periods_before") + F.col("_turn")).cast("bigint").alias("period"),
        "company_name",
        F.col("order_date").alias("valid_from"),
        F.when(same_day, F.col("order_date")).otherwise(F.col("_next_day")).alias("valid_to"),
        (F.coalesce(next_rank, F.col("_total") + 1) - F.col("_rank")).cast("bigint").alias("orders"),
    )


def company_contact_directory(orders: DataFrame) -> DataFrame:
    """Every contact person of each company, from all contacts on its current orders.

    ``orders`` counts the orders that name the person, ``last_order`` is the date
    of the latest. City and postcode both come from the person's entry in the
    latest order; undated orders count as oldest, ties go to the larger order
    id, and within an order to the later entry.
    """
    current = with_order_date(current_orders(orders, ["date", "company_id", "contact_data"]))
    contacts = all_contacts(current.filter(F.col("company_id").isNotNull()), "company_id", "order_id", "order_date")
    named = contacts.filter(F.col("contact_name").isNotNull() & F.col("contact_surname").isNotNull())
    person = ["company_id", "contact_name", "contact_surname"]
    # One row per person and order first: an order may list someone twice.
    per_order = named.groupBy(*person, "order_id", "order_date").agg(F.max(F.struct("position", "city", "cp")).alias("entry"))
    latest = F.max(F.struct("order_date", "order_id", "entry")).alias("latest")
    return per_order.groupBy(*person).agg(latest, F.count("*").alias("orders"), F.max("order_date").alias("last_order")).select(
        *person, "latest.entry.city", "latest.entry.cp", "orders", "last_order"
    )


def company_cohort_retention(orders: DataFrame) -> DataFrame:
    """How many companies order again, by quarter of their first order and quarters since."""
    dated = current_company_orders(orders).filter(F.col("order_date").isNotNull())
    active = dated.select("company_id", quarter_index(F.col("order_date")).alias("quarter")).distinct()
    first = active.groupBy("company_id").agg(F.min("quarter").alias("cohort"))
    sizes = first.groupBy("cohort").agg(F.count("*").alias("cohort_size"))
    since = (F.col("quarter") - F.col("cohort")).cast("int").alias("quarters_since")
    counts = active.join(first, "company_id").groupBy("cohort", since).agg(F.count("*").alias("active"))
    return counts.join(sizes, "cohort").select(
        quarter_name(F.col("cohort")).alias("cohort"),
        "quarters_since",
        "active",
        "cohort_size",
        (F.col("active") / F.col("cohort_size")).cast("double").alias("retention"),
    )


def _component_sizes(groups: DataFrame) -> DataFrame:
    sizes = groups.groupBy("component").agg(F.count("*").alias("group_size"))
    return groups.join(sizes, "component")


def company_identity_resolution(orders: DataFrame) -> DataFrame:
    """Company ids linked through shared normalized names, transitively.

    Names are normalized once per distinct spelling. Each normalized name
    links its ids to its smallest id (a star, never all pairs), and
    connected components merge the stars. ``group_id`` is the smallest id.
    """
    named = orders.filter(F.col("company_id").isNotNull() & F.col("company_name").isNotNull())
    pairs = named.select("company_id", "company_name").distinct()
    norms = pairs.select("company_name").distinct().withColumn("norm", canonical_name(F.col("company_name")))
    by_norm = pairs.join(norms, "company_name").select("company_id", "norm").distinct()
    smallest = by_norm.groupBy("norm").agg(F.min("company_id").alias("b"))
    edges = by_norm.join(smallest, "norm").select(F.col("company_id").alias("a"), "b").filter(F.col("a") != F.col("b"))
    nodes = orders.select(F.col("company_id").alias("node")).filter(F.col("node").isNotNull())
    groups = _component_sizes(connected_components(edges, nodes))
    return groups.select(F.col("node").alias("company_id"), F.col("component").alias("group_id"), "group_size")


def company_group_revenue(orders: DataFrame, documents: DataFrame) -> DataFrame:
    """Net invoiced value per resolved company group."""
    groups = company_identity_resolution(orders).select("company_id", "group_id")
    # Sum per company first (map-side combined), so the join to groups moves
    # one row per company, however many invoices a company has.
    per_company = company_net_totals(orders, documents)
    return (
        per_company.join(groups, "company_id")
        .groupBy("group_id")
        .agg(F.sum("invoices").alias("invoices"), F.sum("net").cast("decimal(38,4)").alias("net_value"))
    )


def company_first_last_order(orders: DataFrame) -> DataFrame:
    return current_company_orders(orders).groupBy("company_id").agg(
        F.count("*").alias("orders"), F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order")
    )


def company_order_gaps(orders: DataFrame) -> DataFrame:
    """Days since the company's previous order, in (order_date, order_id) order.

    Only the first order of a company's day can have a gap above 0: it is
    the distance to the company's previous order day. So the ordered scan
    runs over distinct (company, day) rows, a few hundred per company a
    year however many orders a day brings, and every order joins back to its
    day on (company, day), which spreads even the busiest company.
    """
    dated = current_company_orders(orders).filter(F.col("order_date").isNotNull())
    days = dated.groupBy("company_id", "order_date").agg(F.min("order_id").alias("_first_id"))
    by_company = Window.partitionBy("company_id").orderBy("order_date")
    days = days.withColumn("_prev_day", F.lag("order_date").over(by_company))
    joined = dated.select("company_id", "order_id", "order_date").join(days, ["company_id", "order_date"])
    gap = F.when(F.col("order_id") != F.col("_first_id"), F.lit(0)).otherwise(
        F.datediff(F.col("order_date"), F.col("_prev_day"))
    )
    return joined.select("company_id", "order_id", "order_date", gap.cast("int").alias("gap_days"))


def dormant_companies(orders: DataFrame, as_of: dt.date | None = None, days: int = 365) -> DataFrame:
    """Companies whose last order is more than ``days`` before ``as_of`` (today by default)."""
    last = company_first_last_order(orders).filter(F.col("last_order").isNotNull())
    day = day_or_today(as_of)
    return last.filter(F.col("last_order") < F.date_sub(day, days)).select(
        "company_id", "last_order", F.datediff(day, F.col("last_order")).cast("int").alias("days_since"), "orders"
    )


def company_churn_risk(orders: DataFrame, as_of: dt.date | None = None, min_order_days: int = 3) -> DataFrame:
    """How overdue each company's next order is, against its own rhythm.

    Per company with at least ``min_order_days`` distinct order days:
    ``typical_gap_days`` is the exact median gap between consecutive order
    days, ``days_since`` the days from the last order to ``as_of`` (today
    by default), and
    ``risk`` their ratio; a risk well above 1 means the company is later
    than usual. Works on distinct (company, day) rows throughout.
    """
    dated = current_company_orders(orders).filter(F.col("order_date").isNotNull())
    # Distinct (company, day) rows, read three times below: stored once.
    days = stored(dated.select("company_id", "order_date").distinct(), "company_days")
    by_company = Window.partitionBy("company_id").orderBy("order_date")
    gaps = days.select("company_id", F.datediff("order_date", F.lag("order_date").over(by_company)).alias("gap"))
    typical = exact_median(gaps, ["company_id"], "gap", "typical_gap_days")
    last = days.groupBy("company_id").agg(F.max("order_date").alias("last_order"), F.count("*").alias("order_days"))
    joined = last.filter(F.col("order_days") >= min_order_days).join(typical.select("company_id", "typical_gap_days"), "company_id")
    since = F.datediff(day_or_today(as_of), F.col("last_order"))
    return joined.select(
        "company_id",
        "last_order",
        "order_days",
        F.col("typical_gap_days").cast("double"),
        since.cast("int").alias("days_since"),
        F.when(F.col("typical_gap_days") > 0, since / F.col("typical_gap_days")).cast("double").alias("risk"),
    )


def company_crate_preference(orders: DataFrame) -> DataFrame:
    """Each company's most ordered crate type (ties: alphabetical) and its share."""
    current = current_orders(orders, ["company_id", "crate_type"])
    typed = current.filter(F.col("company_id").isNotNull() & F.col("crate_type").isin(*CRATE_TYPES))
    counts = typed.groupBy("company_id", "crate_type").agg(F.count("*").alias("n"))
    # At most three aggregated rows per company.
    ranked = Window.partitionBy("company_id").orderBy(F.col("n").desc(), F.col("crate_type").asc())
    scored = counts.select(
        "*", F.row_number().over(ranked).alias("_r"), F.sum("n").over(Window.partitionBy("company_id")).alias("_all")
    )
    return scored.filter(F.col("_r") == 1).select(
        "company_id",
        F.col("crate_type").alias("top_crate"),
        F.col("n").alias("top_orders"),
        (F.col("n") / F.col("_all")).cast("double").alias("share"),
    )


def company_crate_switches(orders: DataFrame) -> DataFrame:
    """Years in which a company's dominant crate type changed.

    On current orders with a company, a parsed date and a known crate type,
    the dominant type of a (company, year) is the one with most orders
    (ties: alphabetical). One row per year whose dominant type differs from
    the company's previous year with orders: ``previous_crate``,
    ``new_crate``, its ``new_share`` of the year's orders and ``orders``.
    Ordering runs over (company, year) summaries only.
    """
    typed = current_company_orders(orders).filter(
        F.col("order_date").isNotNull() & F.col("crate_type").isin(*CRATE_TYPES)
    )
    counts = typed.groupBy("company_id", F.year("order_date").alias("year"), "crate_type").agg(F.count("*").alias("n"))
    in_year = Window.partitionBy("company_id", "year")
    ranked = counts.select(
        "*",
        F.row_number().over(in_year.orderBy(F.col("n").desc(), F.col("crate_type").asc())).alias("_r"),
        F.sum("n").over(in_year).alias("orders"),
    )
    by_year = Window.partitionBy("company_id").orderBy("year")
    dominant = ranked.filter(F.col("_r") == 1).select(
        "company_id",
        F.col("year").cast("int").alias("year"),
        F.lag("crate_type").over(by_year).alias("previous_crate"),
        F.col("crate_type").alias("new_crate"),
        (F.col("n") / F.col("orders")).cast("double").alias("new_share"),
        "orders",
    )
    return dominant.filter(F.col("previous_crate").isNotNull() & (F.col("previous_crate") != F.col("new_crate")))


def company_net_totals(orders: DataFrame, documents: DataFrame) -> DataFrame:
    joined = invoiced_current_orders(orders, documents).filter(F.col("company_id").isNotNull())
    return joined.groupBy("company_id").agg(F.sum("net_value").alias("net"), F.count("*").alias("invoices"))


def top_companies_by_net_value(orders: DataFrame, documents: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` companies with the largest exact net sum; ties by company id."""
    totals = company_net_totals(orders, documents).filter(F.col("net").isNotNull())
    top = totals.orderBy(F.col("net").desc(), F.col("company_id").asc()).limit(k)
    # The window runs over the k rows kept by the top-k above.
    ordered = Window.orderBy(F.col("net").desc(), F.col("company_id").asc())
    return top.select(
        F.row_number().over(ordered).cast("int").alias("position"),
        "company_id",
        F.round("net", 2).cast("decimal(38,2)").alias("net_value"),
    )


def company_cumulative_net_value(orders: DataFrame, documents: DataFrame) -> DataFrame:
    """Per company and order month, net value and its running total."""
    joined = invoiced_current_orders(orders, documents).filter(
        F.col("company_id").isNotNull() & F.col("order_date").isNotNull()
    )
    monthly = joined.groupBy("company_id", year_month(F.col("order_date")).alias("year_month")).agg(
        F.coalesce(F.sum("net_value"), F.lit(0)).cast("decimal(38,4)").alias("month_net")
    )
    # One row per company and month with invoices.
    running = Window.partitionBy("company_id").orderBy("year_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cumulative = F.sum("month_net").over(running).cast("decimal(38,4)").alias("cumulative_net")
    return monthly.select("company_id", "year_month", "month_net", cumulative)


def company_features(orders: DataFrame, documents: DataFrame) -> DataFrame:
    """Per company: order count, crate mix, orders per active month, mean invoice net."""
    current = current_company_orders(orders)
    activity = current.groupBy("company_id").agg(
        F.count("*").alias("orders"),
        *[(F.count_if(F.col("crate_type") == t) / F.count("*")).alias(f"{t.lower()}_share") for t in CRATE_TYPES],
        F.countDistinct(year_month(F.col("order_date"))).alias("_months"),
    )
    value = company_net_totals(orders, documents).select(
        "company_id", (F.col("net") / F.col("invoices")).cast("double").alias("avg_invoice_net")
    )
    return activity.join(value, "company_id", "left").select(
        "company_id",
        "orders",
        *[f"{t.lower()}_share" for t in CRATE_TYPES],
        (F.col("orders") / F.greatest(F.col("_months"), F.lit(1))).cast("double").alias("orders_per_month"),
        F.coalesce("avg_invoice_net", F.lit(0.0)).alias("avg_invoice_net"),
    )


def company_segments(orders: DataFrame, documents: DataFrame, k: int = 4, seed: int = 42) -> DataFrame:
    """Cluster companies by crate mix, order frequency and invoice value.

    Features are standardized and clustered with Spark ML's distributed
    k-means (k-means|| initialisation, fixed seed). Returns the features
    and ``segment``, the cluster index.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    # k-means passes over its input once per iteration: store the features
    # so each pass reads a small table instead of re-deriving it from raw rows.
    features = stored(company_features(orders, documents), "company_features")
    inputs = ["plastic_share", "wood_share", "metal_share", "orders_per_month", "avg_invoice_net"]
    assembled = VectorAssembler(inputCols=inputs, outputCol="_raw").transform(features)
    scaler = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True).fit(assembled)
    scaled = scaler.transform(assembled)
    model = KMeans(featuresCol="_features", predictionCol="segment", k=k, seed=seed).fit(scaled)
    return model.transform(scaled).select("company_id", F.col("segment").cast("int"), "orders", *inputs)


# --------------------------------------------------------------- jobs


def company_sales_owners_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return company_sales_owners(crate_orders(spark, tables_dir))


def company_name_variants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return company_name_variants(crate_orders(spark, tables_dir))


def company_name_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return company_name_history(crate_orders(spark, tables_dir))


def company_identity_resolution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return company_identity_resolution(crate_orders(spark, tables_dir))


def company_group_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return company_group_revenue(crate_orders(spark, tables_dir), invoice_documents(spark, tables_dir))


def company_first_last_order_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return company_first_last_order(crate_orders(spark, tables_dir))


def company_order_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return company_order_gaps(crate_orders(spark, tables_dir))


def dormant_companies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dormant_companies(crate_orders(spark, tables_dir), as_of=DORMANT_AS_OF)


def company_crate_preference_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return company_crate_preference(crate_orders(spark, tables_dir))


def top_companies_by_net_value_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_companies_by_net_value(crate_orders(spark, tables_dir), invoice_documents(spark, tables_dir))


def company_cumulative_net_value_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return company_cumulative_net_value(crate_orders(spark, tables_dir), invoice_documents(spark, tables_dir))


def company_segments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return company_segments(crate_orders(spark, tables_dir), invoice_documents(spark, tables_dir))


def company_churn_risk_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return company_churn_risk(crate_orders(spark, tables_dir), as_of=DORMANT_AS_OF)


def company_crate_switches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return company_crate_switches(crate_orders(spark, tables_dir))


def company_contact_directory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return company_contact_directory(crate_orders(spark, tables_dir))


def company_cohort_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return company_cohort_retention(crate_orders(spark, tables_dir))
