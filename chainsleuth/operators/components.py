"""Groups of linked rows: connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsleuth.operators.features import materialize


def linked_groups(links: DataFrame) -> DataFrame:
    """(node, group) for every node of the links (a, b); ``group`` is the smallest node reachable.

    Each round joins every node to the smallest node among its neighbours and then replaces links by
    links to it, so that long chains shrink exponentially and no group is gathered in one task. Every
    round is written to the shared folder.
    """
    ends = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    ends, before = materialize(ends), None
    while True:
        both = ends.union(ends.select("b", "a")).toDF("u", "v")
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        outer = materialize(both.join(least, "u").where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct())
        least = outer.groupBy("a").agg(F.min("b").alias("m"))
        inner = outer.join(least, "a").where("b != m").select("b", "m")
        ends = materialize(least.union(inner).distinct().toDF("a", "b"))
        state = ends.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return ends.union(ends.select("b", "b").distinct()).toDF("node", "group")
        before = state
