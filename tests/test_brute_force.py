"""Jobs without reference SQL, checked against brute-force Python over the same rows."""

from __future__ import annotations

import math
import re
import statistics
import unicodedata
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from cratekit.plans import companies, invoices, orders, owners

SCALES = ["sf0.01", "odd"]


def _rows(data_root, scale, name):
    return pq.read_table(data_root / scale / f"{name}.parquet").to_pylist()


def _current(rows):
    best = {}
    for r in rows:
        if r["order_id"] is None:
            continue
        key = (r["loaded_at"], r["source_file"], r["line_no"])
        if r["order_id"] not in best or key > best[r["order_id"]][0]:
            best[r["order_id"]] = (key, r)
    return [v[1] for v in best.values()]


def _owners(text):
    if text is None:
        return []
    return [p.strip(" \t") for p in text.split(",") if p.strip(" \t") != ""]


def _components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: (min(members), len(members)) for members in groups.values() for n in members}


@pytest.mark.parametrize("scale", SCALES)
def test_collaboration_groups_match_union_find(spark, data_root, scale):
    cur = _current(_rows(data_root, scale, "crate_orders"))
    nodes, edges = set(), []
    for r in cur:
        names = _owners(r["salesowners"])
        nodes.update(names)
        edges += [(names[0], n) for n in names[1:]]
    expected = _components(nodes, edges)
    got = owners.owner_collaboration_groups(spark.read.parquet(str(data_root / scale / "crate_orders.parquet"))).collect()
    assert {r.salesowner: (r.group_id, r.group_size) for r in got} == expected
    assert len(got) == len(expected)


@pytest.mark.parametrize("scale", SCALES)
def test_identity_resolution_matches_union_find(spark, data_root, scale):
    rows = _rows(data_root, scale, "crate_orders")
    nodes = {r["company_id"] for r in rows if r["company_id"] is not None}
    by_norm = defaultdict(set)
    for r in rows:
        if r["company_id"] is not None and r["company_name"] is not None:
            canon = re.sub(r"[ \t]+", " ", unicodedata.normalize("NFC", r["company_name"]).strip(" \t")).lower()
            by_norm[canon].add(r["company_id"])
    edges = [(min(ids), i) for ids in by_norm.values() for i in ids]
    expected = _components(nodes, edges)
    got = companies.company_identity_resolution(spark.read.parquet(str(data_root / scale / "crate_orders.parquet"))).collect()
    assert {r.company_id: (r.group_id, r.group_size) for r in got} == expected


@pytest.mark.parametrize("scale", SCALES)
def test_value_outliers_match_median_and_mad(spark, data_root, scale):
    tables = str(data_root / scale)
    joined = invoices.invoiced_current_orders(
        spark.read.parquet(f"{tables}/crate_orders.parquet"), spark.read.parquet(f"{tables}/invoice_documents.parquet")
    ).filter("net_value IS NOT NULL AND company_id IS NOT NULL")
    per_company = defaultdict(list)
    for r in joined.select("invoice_id", "company_id", "net_value").collect():
        per_company[r.company_id].append((r.invoice_id, r.net_value))
    expected = {}
    for company, items in per_company.items():
        if len(items) < 5:
            continue
        med = statistics.median([v for _, v in items])
        mad = statistics.median([abs(v - med) for _, v in items])
        for inv, v in items:
            if mad > 0 and abs(v - med) > 5 * mad:
                expected[inv] = (company, v, float(med), float(abs(v - med) / mad))
    got = invoices.invoice_value_outliers(
        spark.read.parquet(f"{tables}/crate_orders.parquet"), spark.read.parquet(f"{tables}/invoice_documents.parquet")
    ).collect()
    assert {r.invoice_id for r in got} == set(expected)
    for r in got:
        company, v, med, score = expected[r.invoice_id]
        assert (r.company_id, r.net_value) == (company, v)
        assert math.isclose(r.med, med) and math.isclose(r.score, score, rel_tol=1e-9)


def test_stratified_sample_is_deterministic_and_bounded(spark, data_root):
    path = str(data_root / "sf0.1" / "crate_orders.parquet")
    df = spark.read.parquet(path)
    first = orders.current_orders(df)
    sample = invoices.stratified_order_sample(df)
    again = invoices.stratified_order_sample(df.repartition(7))
    rows = sample.collect()
    assert sorted(rows) == sorted(again.collect())
    assert len({r.order_id for r in rows}) == len(rows)
    strata = {r.crate_type: r.n for r in first.groupBy("crate_type").count().withColumnRenamed("count", "n").collect()}
    by_type = defaultdict(int)
    for r in rows:
        by_type[r.crate_type] += 1
    for crate in ("Plastic", "Wood", "Metal"):
        n = strata.get(crate, 0)
        assert abs(by_type[crate] - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2


@pytest.mark.parametrize("scale", SCALES)
def test_approximate_jobs_within_bounds(spark, data_root, scale):
    df = spark.read.parquet(str(data_root / scale / "crate_orders.parquet"))
    exact = {r.salesowner: r.companies for r in owners.owner_company_reach(df).collect()}
    approx = {r.salesowner: r.approx_companies for r in owners.approx_companies_per_owner(df).collect()}
    assert set(approx) == set(exact)
    for owner, n in exact.items():
        assert abs(approx[owner] - n) <= 0.1 * n
    cur = _current(_rows(data_root, scale, "crate_orders"))
    mentions = defaultdict(int)
    for r in cur:
        for name in _owners(r["salesowners"]):
            mentions[name] += 1
    total = sum(mentions.values())
    top = {r.salesowner: r.approx_count for r in owners.approx_top_owners(df).collect()}
    for name, count in mentions.items():
        if count >= 0.01 * total:
            assert name in top and abs(top[name] - count) <= 0.01 * count
        if count < 0.009 * total:
            assert name not in top


def test_company_segments_cover_every_company(spark, data_root):
    tables = str(data_root / "sf0.01")
    df = spark.read.parquet(f"{tables}/crate_orders.parquet")
    seg = companies.company_segments(df, spark.read.parquet(f"{tables}/invoice_documents.parquet")).collect()
    ids = [r.company_id for r in seg]
    assert len(ids) == len(set(ids)) == orders.current_orders(df).filter("company_id IS NOT NULL").select("company_id").distinct().count()
    assert {r.segment for r in seg} <= set(range(4))


def test_forecast_extends_a_linear_trend(spark):
    from tests.fixtures import orders_df

    # Made-up plastic orders: one owner with 1, 2 and 3 orders in three months.
    rows = [(f"o{i}", d, "c1", "C", "Plastic", None, "Ana Kal") for i, d in enumerate(
        ["01.01.24", "01.02.24", "02.02.24", "01.03.24", "02.03.24", "03.03.24"])]
    got = owners.plastic_demand_forecast(orders_df(spark, rows)).collect()
    assert len(got) == 1
    assert got[0].forecast_month == "2024-04" and got[0].history_months == 3
    assert math.isclose(got[0].forecast_orders, 4.0) and math.isclose(got[0].recent_mean, 2.0)


def test_forecast_uses_all_months_unless_told_otherwise(spark):
    from tests.fixtures import orders_df

    # Made-up plastic orders: two in the first month, then one a month for two years.
    dates = ["02.01.22"] + [f"01.{month:02}.{year}" for year in (22, 23) for month in range(1, 13)]
    rows = [(f"o{i}", d, "c1", "C", "Plastic", None, "Ana Kal") for i, d in enumerate(dates)]
    whole = owners.plastic_demand_forecast(orders_df(spark, rows)).first()
    slope, intercept = statistics.linear_regression(range(24), [2] + [1] * 23)
    assert whole.history_months == 24 and whole.recent_mean == 1
    assert math.isclose(whole.forecast_orders, intercept + 24 * slope)
    last = owners.plastic_demand_forecast(orders_df(spark, rows), history_months=12).first()
    assert last.history_months == 12 and math.isclose(last.forecast_orders, 1.0)


@pytest.mark.parametrize("scale", SCALES)
def test_churn_risk_matches_day_gaps(spark, data_root, scale):
    import datetime as dt

    cur = _current(_rows(data_root, scale, "crate_orders"))
    days = defaultdict(set)
    for r in cur:
        d = r["date"]
        if r["company_id"] is None or d is None or not re.fullmatch(r"[0-9]{2}\.[0-9]{2}\.[0-9]{2}", d):
            continue
        try:
            day = dt.date(2000 + int(d[6:8]), int(d[3:5]), int(d[0:2]))
        except ValueError:
            continue
        days[r["company_id"]].add(day)
    expected = {}
    for company, ds in days.items():
        ordered = sorted(ds)
        if len(ordered) < 3:
            continue
        gap = statistics.median([(b - a).days for a, b in zip(ordered, ordered[1:])])
        since = (dt.date(2026, 7, 1) - ordered[-1]).days
        expected[company] = (ordered[-1], len(ordered), float(gap), since, since / gap if gap > 0 else None)
    raw = spark.read.parquet(str(data_root / scale / "crate_orders.parquet"))
    got = companies.company_churn_risk(raw, as_of=dt.date(2026, 7, 1)).collect()
    assert {r.company_id for r in got} == set(expected)
    for r in got:
        last, n, gap, since, risk = expected[r.company_id]
        assert (r.last_order, r.order_days, r.days_since) == (last, n, since)
        assert math.isclose(r.typical_gap_days, gap)
        assert (r.risk is None and risk is None) or math.isclose(r.risk, risk)


def test_commission_forecast_extends_the_trend(spark):
    from cratekit.plans import commissions
    from tests.fixtures import documents_df, invoice_body, orders_df

    # Made-up orders for one owner in three months, invoiced 100, 200 and 300 euros.
    rows = [(f"o{i}", d, "c1", "C", "Wood", None, "Ana Kal") for i, d in enumerate(["05.01.24", "05.02.24", "05.03.24"])]
    docs = documents_df(spark, [invoice_body([(f"i{i}", f"o{i}", "c1", str(10000 * (i + 1)), "0") for i in range(3)])])
    got = commissions.owner_commission_forecast(orders_df(spark, rows), docs).collect()
    assert [(r.salesowner, r.forecast_month, r.history_months) for r in got] == [("Ana Kal", "2024-04", 3)]
    assert math.isclose(got[0].forecast_commission, 24.0) and math.isclose(got[0].recent_mean, 12.0)


@pytest.mark.parametrize("scale", SCALES)
def test_net_value_quantiles_within_two_percent(spark, data_root, scale):
    tables = str(data_root / scale)
    orders_df = spark.read.parquet(f"{tables}/crate_orders.parquet")
    docs = spark.read.parquet(f"{tables}/invoice_documents.parquet")
    joined = invoices.invoiced_current_orders(orders_df, docs).filter(
        "net_value IS NOT NULL AND crate_type IN ('Plastic', 'Wood', 'Metal')"
    )
    nets = defaultdict(list)
    for r in joined.select("crate_type", "net_value").collect():
        nets[r.crate_type].append(r.net_value)
    got = {r.crate_type: r for r in invoices.approx_net_value_quantiles(orders_df, docs).collect()}
    assert set(got) == set(nets)
    for crate, values in nets.items():
        values.sort()
        n = len(values)
        assert got[crate].n == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact = float(values[max(math.ceil(q * n), 1) - 1])
            assert abs(getattr(got[crate], name) - exact) <= 0.02 * abs(exact), (crate, name)


@pytest.mark.parametrize("scale", SCALES)
def test_group_revenue_sums_companies_of_each_group(spark, data_root, scale):
    tables = str(data_root / scale)
    raw = spark.read.parquet(f"{tables}/crate_orders.parquet")
    docs = spark.read.parquet(f"{tables}/invoice_documents.parquet")
    group_of = {r.company_id: r.group_id for r in companies.company_identity_resolution(raw).collect()}
    expected = defaultdict(lambda: [0, None])
    joined = invoices.invoiced_current_orders(raw, docs).filter("company_id IS NOT NULL")
    for r in joined.select("company_id", "net_value").collect():
        slot = expected[group_of[r.company_id]]
        slot[0] += 1
        if r.net_value is not None:
            slot[1] = r.net_value if slot[1] is None else slot[1] + r.net_value
    got = {r.group_id: [r.invoices, r.net_value] for r in companies.company_group_revenue(raw, docs).collect()}
    assert got == {k: v for k, v in expected.items()}
