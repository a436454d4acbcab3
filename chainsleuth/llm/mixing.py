"""Mix the sources of a corpus to target weights by repeating or thinning out their documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainsleuth.llm.graph import join_lookup, stored

#: Draws compared per source; the one that comes nearest to the target is used.
SEEDS = 32
MAX_REPEATS = 3


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _draw(seed) -> Column:
    """A number in [0, 1) that depends on the document's key and the seed alone."""
    return F.pmod(F.xxhash64("mix_key", seed), F.lit(1 << 53)) / F.lit(float(1 << 53))


def _copies(rate: Column, seed) -> Column:
    return (F.floor(rate) + (_draw(seed) < rate - F.floor(rate)).cast("long")).cast("long")


def measured(docs: DataFrame) -> DataFrame:
    """(doc_id, source, mix_size, mix_key): words of each document and the key of its draws."""
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("mix_size"), F.xxhash64("doc_id", "text").alias("mix_key"))


def source_rates(sizes: DataFrame, weights: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(source, source_size, target, rate, seed) for every source of ``sizes`` (from ``measured``).

    ``weights`` has (source, weight). The targets share the words of all sources by weight; none
    exceeds ``max_repeats`` times its source's words, and what is cut off is shared again by weight
    among the others. A source without a weight, or without words, has the target 0. A null source
    is a source like any other.

    The level L with target = min(cap, weight * L) is found from sums over the sources alone.
    """
    per_source = sizes.groupBy("source").agg(F.sum("mix_size").alias("source_size"))
    weighed = per_source.join(weights.withColumnRenamed("source", "w_source"), F.col("source").eqNullSafe(F.col("w_source")), "left")
    weighed = stored(weighed.select("source", "source_size", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).cast("double").alias("weight"), (F.col("source_size") * max_repeats).cast("double").alias("cap")), "sources")
    total, level, before = weighed.agg(F.sum("source_size")).first()[0] or 0, 0.0, -1.0
    while level > before:
        full = F.col("cap") < F.col("weight") * level
        capped, free = weighed.agg(F.sum(F.when(full, F.col("cap")).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        before, level = level, (total - (capped or 0.0)) / free if free else level
    target = F.least("cap", F.col("weight") * level)
    rates = weighed.select("source", "source_size", target.alias("target"), F.when(F.col("source_size") > 0, target / F.col("source_size")).otherwise(0.0).alias("rate"))
    taken = [F.sum(F.col("mix_size") * _copies(F.col("rate"), F.lit(s))).alias(f"s{s}") for s in range(SEEDS)]
    tried = with_rates(sizes, rates).groupBy("source", "target").agg(*taken)
    misses = F.array(*(F.struct(F.abs(F.col(f"s{s}") - F.col("target")).alias("miss"), F.lit(s).alias("seed")) for s in range(SEEDS)))
    seeds = tried.select(F.col("source").alias("s_source"), F.array_min(misses)["seed"].alias("seed"))
    return stored(rates.join(seeds, F.col("source").eqNullSafe(F.col("s_source")), "left").drop("s_source"), "rates")


def with_rates(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """``docs`` with the columns of their source's rates."""
    known = rates.withColumnRenamed("source", "mix_source")
    return join_lookup(docs, known, docs["source"].eqNullSafe(known["mix_source"])).drop("mix_source")


def with_copies(sizes: DataFrame, rates: DataFrame) -> DataFrame:
    """``sizes`` with their source's rates and ``copies``: floor(rate), plus one when the
    document's draw falls below the fraction. Rows equal in id and text share a draw."""
    return with_rates(sizes, rates).withColumn("copies", _copies(F.col("rate"), F.col("seed")))


def mix(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Every document as often as its source's rate asks for, in the columns of ``docs``."""
    names = [f"c{i}" for i in range(len(docs.columns))]
    packed = docs.select(F.col("source"), F.xxhash64("doc_id", "text").alias("mix_key"), F.struct("*").alias("row"))
    repeated = with_copies(packed, rates).where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return repeated.select(*(F.col("row")[c].alias(n) for c, n in zip(docs.columns, names))).toDF(*docs.columns)


def cyclic_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """(source, weight): sources in code-point order, null last, weigh 1 to ``cycle``, repeating."""
    from pyspark.sql import Window

    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.select("source").distinct().select("source", (place % cycle + 1).cast("double").alias("weight"))
