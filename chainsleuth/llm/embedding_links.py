"""Near-duplicate vectors through iterative quantisation and multi-index Hamming tables.

A learned rotation turns vectors into balanced binary codes. Codes are cut into words, one hash table
per word; vectors that agree in a word but for one bit are candidates, and the original vectors decide.
"""

from __future__ import annotations

from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainsleuth.llm.graph import connected_components, stored

#: Rotations are learned from at most so many vectors; every vector is indexed.
FIT_ROWS = 20_000
ROUNDS = 30
#: Share of links at the threshold itself that the tables may miss; closer vectors are missed less.
MISSED = 0.03


def rotations(sample: np.ndarray, wanted: int, seed: int = 7) -> np.ndarray:
    """(dimension, bits) with at least ``wanted`` bits: principal axes, rotated from several random
    starts until the signs of the projections fit these best."""
    centred = sample - sample.mean(axis=0)
    _, _, axes = np.linalg.svd(centred.T @ centred)
    rng, found, bits = np.random.default_rng(seed), [], sample.shape[1]
    for _ in range(ceil(wanted / bits)):
        turn, _ = np.linalg.qr(rng.normal(size=(bits, bits)))
        projected = centred @ axes.T
        for _ in range(ROUNDS):
            left, _, right = np.linalg.svd(np.sign(projected @ turn).T @ projected)
            turn = (left @ right).T
        found.append(axes.T @ turn)
    return np.concatenate(found, axis=1)


def padded(vectors: list[list[float]], dimension: int) -> np.ndarray:
    if all(len(v) == dimension for v in vectors):
        return np.array(vectors, float).reshape(-1, dimension)
    return np.array([(list(v) + [0.0] * dimension)[:dimension] for v in vectors])


def table_layout(rows: int, threshold: float) -> tuple[int, int]:
    """Bits per word and number of tables. Words get longer with the logarithm of the rows, so that
    tables stay selective; tables are added until a pair at the threshold is found often enough, given
    that its codes differ in each bit with a chance of its angle over pi."""
    width = max(8, ceil(log(max(2, rows), 2)))
    differ = np.arccos(threshold) / np.pi
    found = (1 - differ) ** width + width * differ * (1 - differ) ** (width - 1)
    return width, ceil(log(MISSED) / log(1 - found))


def cosine(a: Column, b: Column) -> Column:
    """Of two arrays of unit vectors' components."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, unit): vectors scaled to length 1, in double precision; null, zero and non-finite ones are left out."""
    parts = vectors.select("vec_id", F.transform("embedding", lambda x: x.cast("double")).alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    largest = F.array_max(F.transform("v", F.abs))
    scaled = parts.where(F.col("v").isNotNull() & finite & (largest > 0)).select("vec_id", F.transform("v", lambda x: x / largest).alias("v"))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    return scaled.select("vec_id", F.transform("v", lambda x: x / length).alias("unit"))


def candidate_pairs(classes: DataFrame, threshold: float) -> DataFrame:
    """(a, b): pairs a < b of ``classes`` (node, unit) that agree in a word of their codes but for one bit,
    and in all their bits nearly as well as the angle at the threshold lets expect."""
    spark, rows = classes.sparkSession, classes.count()
    sample = classes.orderBy(F.xxhash64("node")).limit(FIT_ROWS).select("unit").collect()
    dimension = max((len(r.unit) for r in sample), default=1)
    width, tables = table_layout(rows, threshold)
    sent = spark.sparkContext.broadcast(rotations(padded([r.unit for r in sample] or [[0.0]], dimension), width * tables))
    #: Six standard deviations above the differing bits expected at the threshold.
    differ, bits = np.arccos(threshold) / np.pi, min(63, width * tables)
    most = int(bits * differ + 6 * np.sqrt(bits * differ * (1 - differ)))

    def words(batches, probe: bool):
        powers = 1 << np.arange(63, dtype=np.int64)
        flips = np.concatenate([[0], powers[:width]]) if probe else np.zeros(1, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                rows = batch.slice(at, 2000)
                signs = padded(rows.column(1).to_pylist(), dimension) @ sent.value > 0
                code, owner = signs[:, :bits] @ powers[:bits], pa.array(np.repeat(np.arange(len(signs)), len(flips)))
                for table in range(tables):
                    keys = (signs[:, table * width : (table + 1) * width] @ powers[:width])[:, None] ^ flips
                    yield pa.RecordBatch.from_arrays([pa.array(keys.ravel() * tables + table), rows.column(0).take(owner), pa.array(code).take(owner)], ["key", "node", "code"])

    kept = classes.select("node", "unit")
    schema = f"key long, node {kept.schema['node'].dataType.simpleString()}, code long"
    listed = kept.mapInArrow(lambda batches: words(batches, False), schema).toDF("key", "a", "x")
    probes = kept.mapInArrow(lambda batches: words(batches, True), schema).toDF("key", "b", "y")
    return listed.join(probes, "key").where((F.col("a") < F.col("b")) & (F.bit_count(F.col("x").bitwiseXOR(F.col("y"))) <= most)).select("a", "b").distinct()


def verified(pairs: DataFrame, classes: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose original vectors have a cosine of at least ``threshold``."""
    first, second = (classes.select(F.col("node").alias(n), F.col("unit").alias(u)) for n, u in (("a", "x"), ("b", "y")))
    return pairs.join(first, "a").join(second, "b").where(cosine(F.col("x"), F.col("y")) >= threshold).select("a", "b")


def link_vectors(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """(vec_id, n_links, component_id) for every row: how many other vectors have a cosine of at least
    ``threshold`` with it, and the smallest id reachable through such links.

    Equal vectors are handled as one and counted as often as they occur. Vectors that are null, zero or
    not finite link with nothing. Shorter vectors count as padded with zeros.
    """
    units = stored(usable(vectors), "units")
    classes = stored(units.groupBy("unit").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "vector-classes")
    pairs = stored(verified(candidate_pairs(classes, threshold), classes, threshold), "links")
    both = pairs.union(pairs.select("b", "a"))
    linked = both.join(classes.select(F.col("node").alias("b"), "copies"), "b").groupBy("a").agg(F.sum("copies").alias("others"))
    grouped = connected_components(pairs).withColumnRenamed("node", "in_component")
    known = classes.join(linked, classes["node"] == linked["a"], "left").join(grouped, F.col("node") == F.col("in_component"), "left")
    known = stored(known.select("unit", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("component_id")), "linked-classes")
    per_vector = units.join(known, "unit").select(F.col("vec_id").alias("linked_id"), "n_links", "component_id")
    result = vectors.select("vec_id").join(per_vector, F.col("vec_id") == F.col("linked_id"), "left")
    return result.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
