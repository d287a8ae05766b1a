"""The reusable operators on inputs built here."""

from __future__ import annotations

import random
import statistics
from decimal import Decimal

from pyspark.sql import functions as F

from cratekit.operators.components import connected_components
from cratekit.operators.latest import latest_per_key
from cratekit.operators.quantiles import exact_median
from cratekit.operators.sampling import bernoulli


def test_exact_median_matches_statistics(spark):
    rng = random.Random(7)
    rows = []
    groups = {
        "big": [Decimal(rng.randint(-5000, 5000)) / 100 for _ in range(20001)],
        "even": [Decimal(v) for v in (1, 2, 3, 10)],
        "repeats": [Decimal(5)] * 50 + [Decimal(1)] * 3 + [Decimal(9)] * 48,
        "one": [Decimal("2.5")],
    }
    for name, values in groups.items():
        rows += [(name, v) for v in values]
    rows += [("one", None), ("nulls_only", None)]
    df = spark.createDataFrame(rows, "g string, v decimal(12,2)")
    got = {r.g: (r.n, r.median) for r in exact_median(df, ["g"], "v").collect()}
    assert set(got) == set(groups)
    for name, values in groups.items():
        assert got[name][0] == len(values)
        assert Decimal(got[name][1]) == statistics.median(values), name


def test_components_of_a_long_chain_and_isolated_nodes(spark):
    n = 300
    order = list(range(n))
    random.Random(3).shuffle(order)
    edges = [(f"n{order[i]:04d}", f"n{order[i + 1]:04d}") for i in range(n - 1)]
    edges += [("x2", "x1"), ("x3", "x2")]
    nodes = [f"n{i:04d}" for i in range(n)] + ["x1", "x2", "x3", "lonely"]
    got = {
        r.node: r.component
        for r in connected_components(
            spark.createDataFrame(edges, "a string, b string"), spark.createDataFrame([(x,) for x in nodes], "node string")
        ).collect()
    }
    assert got == {**{f"n{i:04d}": "n0000" for i in range(n)}, "x1": "x1", "x2": "x1", "x3": "x1", "lonely": "lonely"}


def test_latest_per_key_breaks_ties_in_order(spark):
    rows = [("k", 1, "a", 1, "old"), ("k", 2, "a", 1, "mid"), ("k", 2, "b", 0, "new"), ("j", None, "z", 9, "only")]
    df = spark.createDataFrame(rows, "k string, t int, f string, l int, v string")
    got = {r.k: r.v for r in latest_per_key(df, "k", ["t", "f", "l"]).collect()}
    assert got == {"k": "new", "j": "only"}


def test_bernoulli_is_stable_and_near_its_fraction(spark):
    df = spark.range(200_000).select(F.col("id").cast("string").alias("key"))
    once = df.filter(bernoulli(F.col("key"), 0.05, 42))
    again = df.repartition(13).filter(bernoulli(F.col("key"), 0.05, 42))
    assert sorted(r.key for r in once.collect()) == sorted(r.key for r in again.collect())
    assert abs(once.count() - 10_000) < 4 * (10_000**0.5)


def _plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "simple")


def test_spread_only_touches_inputs_with_few_files(spark, tmp_path):
    from cratekit.operators.partitioning import spread_small_input

    slots = spark.sparkContext.defaultParallelism
    spark.range(1000).repartition(slots * 2).write.parquet(str(tmp_path / "many"))
    spark.range(1000).coalesce(1).write.parquet(str(tmp_path / "one"))
    many = spread_small_input(spark.read.parquet(str(tmp_path / "many")))
    one = spread_small_input(spark.read.parquet(str(tmp_path / "one")))
    assert "RoundRobinPartitioning" not in _plan(many)
    assert "RoundRobinPartitioning" in _plan(one)
    assert sorted(r.id for r in one.collect()) == list(range(1000))


def test_stored_tables_go_to_fresh_folders_under_the_work_folder(spark):
    from cratekit.session import fresh_dir, stored, work_dir

    base = work_dir(spark)
    first, second = fresh_dir(spark, "t"), fresh_dir(spark, "t")
    assert first != second and first.startswith(base) and second.startswith(base)
    df = stored(spark.range(5), "t")
    assert sorted(r.id for r in df.collect()) == [0, 1, 2, 3, 4]
    assert all(path.startswith(base) or base.split(":", 1)[-1] in path for path in df.inputFiles())


def test_count_below_is_a_binary_search(spark):
    from cratekit.operators.quantiles import count_below

    cuts = [1, 3, 3, 5, 8, 13, 21]
    values = [0, 1, 2, 3, 4, 5, 7, 8, 20, 21, 22]
    df = spark.createDataFrame([(cuts, v) for v in values], "cuts array<int>, v int")
    got = [r.n for r in df.select(count_below(F.col("cuts"), F.col("v"), len(cuts)).alias("n")).collect()]
    assert got == [sum(c < v for c in cuts) for v in values]
