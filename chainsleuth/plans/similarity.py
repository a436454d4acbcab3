"""Similarity jobs over the opcode_listings table of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainsleuth.operators import similarity as sim
from chainsleuth.operators.features import materialize
from chainsleuth.session import ensure_session_defaults
from chainsleuth.sources.tables import Tables


def _listings(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_session_defaults(spark)
    return Tables(spark, data_dir).opcode_listings.select("listing_id", "opcodes")


def opcode_shingles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (listing_id, distinct five-line shingle), with the listing's line count."""
    return sim.shingle_rows(_listings(spark, data_dir))


def opcode_similar_pairs(spark: SparkSession, data_dir: str, threshold: float = sim.DEFAULT_THRESHOLD) -> DataFrame:
    """Every listing pair whose shingle sets have Jaccard >= threshold, exactly."""
    return sim.similar_pairs(_listings(spark, data_dir), threshold)


def opcode_minhash_pairs(spark: SparkSession, data_dir: str, threshold: float = sim.DEFAULT_THRESHOLD) -> DataFrame:
    """Near-duplicate listing pairs from minhash signatures, with an estimated Jaccard."""
    return sim.minhash_pairs(_listings(spark, data_dir), threshold)


def opcode_sequence_ratio(spark: SparkSession, data_dir: str, threshold: float = sim.DEFAULT_THRESHOLD) -> DataFrame:
    """Line-sequence match ratio of every exactly-similar listing pair."""
    listings = _listings(spark, data_dir)
    return sim.sequence_ratio(listings, sim.similar_pairs(listings, threshold))


def opcode_families(spark: SparkSession, data_dir: str, threshold: float = sim.DEFAULT_THRESHOLD) -> DataFrame:
    """The family of near-copied code of each listing, its size, and how many attacked victims it includes."""
    ensure_session_defaults(spark)
    t = Tables(spark, data_dir)
    found = sim.families(t.opcode_listings.select("listing_id", "opcodes"), threshold)
    placed = materialize(t.opcode_listings.select("listing_id", "contract_address").join(found, "listing_id"))
    sizes = placed.groupBy("family_id").agg(F.count("*").alias("family_size"))
    attacked = t.incidents.where(F.col("kind") == "attack").select("incident_id", F.lower("victim_address").alias("victim"))
    victims = placed.join(attacked, F.lower("contract_address") == F.col("victim")).groupBy("family_id").agg(F.countDistinct("incident_id").alias("victims"))
    return placed.join(sizes, "family_id").join(victims, "family_id", "left").select(
        "listing_id", "contract_address", "family_id", "family_size", F.coalesce("victims", F.lit(0)).cast("bigint").alias("attacked_victims")
    )
