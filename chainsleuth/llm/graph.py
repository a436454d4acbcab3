"""Intermediate tables in the shared folder, size-checked broadcasts and connected components."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsleuth.session import fresh_path


def stored(df: DataFrame, label: str, options: dict[str, str] | None = None) -> DataFrame:
    """``df`` written once to the shared folder, with ``options`` of the writer, and read back: later
    stages neither recompute it nor depend on the executors that made it."""
    path = fresh_path(df.sparkSession, label)
    df.write.options(**(options or {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_lookup(big: DataFrame, lookup: DataFrame, on, how: str = "left", most: int = 200_000) -> DataFrame:
    """Join with a lookup table that is broadcast only when it has at most ``most`` rows; a larger
    one is joined by shuffling, where adaptive execution splits hot keys."""
    few = lookup.limit(most + 1).count() <= most
    return big.join(F.broadcast(lookup) if few else lookup, on, how)


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); component is its smallest node.

    Alternates large-star and small-star steps: every step only takes minima per node and joins
    them back, so no component is gathered anywhere and long chains shrink exponentially. Edges with
    a null end or equal ends are ignored.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = stored(edges, "edges"), None
    while True:
        both = reduce(DataFrame.union, [edges, edges.select("b", "a")]).toDF("u", "v")
        least = stored(both.groupBy("u").agg(F.least("u", F.min("v")).alias("m")), "minima")
        large = stored(both.join(least, "u").where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct(), "edges")
        least = stored(large.groupBy("a").agg(F.min("b").alias("m")), "minima")
        inner = large.join(least, "a").where("b != m").select("b", "m")
        edges = stored(least.union(inner).distinct().toDF("a", "b"), "edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.toDF("node", "component").union(roots)
