"""Families of sets that share keys, and the similar pairs within them.

Similar sets have several keys in common. Leaving out the most common keys of
each set, one fewer than that, keeps a passage in many unlike texts from joining
them at all. Sets joined by the keys left form a family. A family is compared by
a tree of signatures in blocks of bounded size. Sets that its blocks leave apart
from most others meet every block afterwards, so no link is lost and no pairs are
listed.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cratekit.llm.signature_tree import link_similar
from cratekit.operators.components import connected_components
from cratekit.session import stored

#: A block ends at so many sets or elements.
BLOCK_SETS = 2048
BLOCK_ELEMENTS = 1 << 19
#: Sets that every block of a large family holds, so that blocks link to each other.
_SHARED_SETS = 8


def find_families(sets: DataFrame) -> DataFrame:
    """``id`` and ``family`` of the sets that may be similar to another.

    ``sets`` has the ``id`` and ``keys`` of each different set once.
    """
    keyed = sets.select("id", F.explode("keys").alias("k")).select("id", "k.least", F.explode("k.parts").alias("part"))
    # Counted in a window, as a join with the counts would move all keys twice.
    shared = keyed.withColumn("n", F.count("*").over(Window.partitionBy("part"))).filter("n > 1")
    held = shared.groupBy("id", "least").agg(F.sort_array(F.collect_list(F.struct("n", "part"))).alias("parts"))
    # Similar sets share ``least`` parts, so one remains when each leaves out one fewer.
    rare = F.slice("parts", F.lit(1), F.size("parts") - F.col("least") + 1)
    kept = stored(held.filter(F.size("parts") >= F.col("least")).select("id", F.explode(rare).alias("p")).select("id", "p.part"), "shared_parts")
    meets = kept.groupBy("part").agg(F.min("id").alias("b"), F.max("id").alias("last")).filter("b < last")
    edges = kept.join(meets, "part").select(F.col("id").alias("a"), "b")
    edges = stored(edges.filter("a != b").distinct(), "family_edges")
    nodes = edges.select(F.col("a").alias("node")).union(edges.select("b"))
    return connected_components(edges, nodes).toDF("id", "family")


def in_blocks(members: DataFrame) -> DataFrame:
    """``members`` with the number of ``blocks`` of their family and their own ``block``.

    They need id, family and size only, so elements can be added afterwards.
    """
    sizes = members.groupBy("family").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("size") / BLOCK_ELEMENTS)).cast("int").alias("blocks")
    )
    return members.join(sizes, "family").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))


def _linked(rows: pd.DataFrame) -> pd.DataFrame:
    """Links from each group to the first of those it was united with.

    Where some rows are on the ``left``, they are compared with the others only.
    """
    groups, left = rows["group"].to_numpy(), rows["left"].to_numpy()
    united = groups if left.all() else link_similar(rows["elements"].tolist(), groups, left if left.any() else None)
    return pd.DataFrame({"a": groups, "b": united})[groups != united]


def _in_groups(rows: DataFrame, *keys: str) -> DataFrame:
    """Links found in each group. Groups are small but take long, so they are not
    gathered in fewer tasks as their few bytes would suggest."""
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(tasks, *keys).groupBy(*keys).applyInPandas(_linked, "a long, b long")


def link_families(members: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that join all similar sets of each family.

    ``members`` has id, family, size and elements, and the columns of :func:`in_blocks`.
    """
    dealt = stored(members, "families")
    large = dealt.filter("blocks > 1")
    drawn = [F.min(F.struct(F.xxhash64("id", F.lit(turn)), "id"))["id"] for turn in range(_SHARED_SETS)]
    first = large.groupBy("family").agg(F.array(*drawn).alias("ids")).select(F.explode("ids").alias("id"))
    everywhere = large.join(first, "id", "left_semi").select(
        "id", "family", "elements", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("of")
    )
    copies = everywhere.filter("of != block").select("id", "family", "elements", F.col("of").alias("block"))
    within = dealt.select("id", "family", "elements", "block").union(copies)
    within = within.withColumns({"group": F.col("id"), "left": F.lit(False)})
    links = stored(_in_groups(within, "family", "block"), "links_in_blocks")
    if large.isEmpty():
        return links
    groups = connected_components(links, large.select(F.col("id").alias("node"))).toDF("id", "group")
    grouped = stored(large.join(groups, "id"), "grouped_families")
    sizes = grouped.groupBy("family", "group").agg(F.count("*").alias("n"))
    top = sizes.groupBy("family").agg(F.max(F.struct("n", "group")).alias("top")).select("family", F.col("top.group").alias("top"))
    apart = grouped.join(top, "family").filter("group != top").drop("top", "blocks", "block")
    apart = in_blocks(apart).select("id", "family", "group", "elements", F.col("block").alias("row"), F.col("blocks").alias("rows"))
    apart = stored(apart, "sets_apart")
    rows = apart.groupBy("family").agg(F.first("rows").alias("rows"))
    columns = grouped.select("family", "blocks").distinct()
    left = apart.join(columns, "family").select(
        "family", "group", "elements", "row", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(True).alias("left")
    )
    right = grouped.join(rows, "family").select(
        "family", "group", "elements", F.explode(F.sequence(F.lit(0), F.col("rows") - 1)).alias("row"), "block", F.lit(False).alias("left")
    )

    return links.union(stored(_in_groups(left.unionByName(right), "family", "row", "block"), "links_across_blocks"))
