"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellprint.llm.store import saved


def _to_smallest(links: DataFrame) -> DataFrame:
    """(node, other) links with low, the smallest of the node and its others."""
    low = links.groupBy("node").agg(F.min("other").alias("low")).select(
        F.col("node").alias("of"), F.least("node", "low").alias("low"))
    return links.join(low.hint("merge"), F.col("node") == F.col("of")).select("node", "other", "low")


def _contract(links: DataFrame) -> DataFrame:
    """One round over (node, other) links with other < node."""
    both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    # Larger neighbours of each node move to the smallest node it knows ...
    large = _to_smallest(both).where("other > node").select(
        F.col("other").alias("node"), F.col("low").alias("other")).distinct()
    # ... then each node and its smaller neighbours do the same.
    small = _to_smallest(large)
    return small.select(F.col("other").alias("node"), F.col("low").alias("other")).unionByName(
        small.select("node", F.col("low").alias("other"))).where("other < node").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b): root is the smallest
    node reachable, itself included. Links may repeat and come in any
    direction; links with a null end are ignored. No links give no rows.

    Each round reads the links it wrote before and contracts every component;
    the rounds grow with the logarithm of the longest path. No neighbour list
    is ever collected: hubs are handled by aggregates and merge joins, none of
    which gathers a table in the driver.
    """
    now = saved(
        links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
        .where("a IS NOT NULL AND b IS NOT NULL AND node > other").distinct(), "links")
    mark = F.struct(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)")))
    before = None
    while (state := now.select(mark.alias("m")).first()["m"]) != before and state[0]:
        before, now = state, saved(_contract(now), "links")
    linked = now.select("node", F.col("other").alias("root"))
    return linked.unionByName(linked.select(F.col("root").alias("node"), "root").distinct())
