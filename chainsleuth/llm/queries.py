"""The operators applied to the tables of a data folder: each function takes (spark, data_dir)."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainsleuth.llm import codebooks, decontamination, embedding_links, filter_audit, licences, line_chunks, mixing, quality, secrets, sharding, simhash, suffix_tree, toxicity
from chainsleuth.llm.graph import join_lookup, stored
from chainsleuth.session import fresh_path

SHARDS = 24


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(doc_id: Column, folds: int) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighing 1, 2, 3 in turn, takes from each document."""
    sizes = stored(mixing.measured(_table(spark, data_dir, "documents")), "measured")
    rates = mixing.source_rates(sizes, mixing.cyclic_weights(sizes))
    taken = (F.col("mix_size") * F.col("copies")).alias("taken")
    return mixing.with_copies(sizes, rates).select("doc_id", F.col("mix_size").alias("size"), "source_size", "target", taken, "copies")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds secrets: counts and places of known formats, and of random strings."""
    found = secrets.scan(_table(spark, data_dir, "documents"))
    base = F.concat("assign", "access", "hex")
    return found.select(
        "doc_id",
        *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in secrets.KINDS),
        F.sha2(secrets.ordered(base).cast("binary"), 256).alias("base_sha256"),
        secrets.ordered(F.concat(base, "random")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of the documents."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = toxicity.fit(docs, labels.where(_fold(F.col("doc_id"), 5) != 0))
    held_out = (_fold(F.col("doc_id"), 5) == 0).alias("held_out")
    return toxicity.scored(docs, model).select("doc_id", held_out, "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document consists of benchmark passages, and of which items."""
    found = decontamination.find_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"].cast("string"))))
    n_hit = decontamination.words_hit(F.col("matches"))
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"), F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"), (F.size("matches") > 0).alias("contaminated"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of each document and its place there, shards near equal in bytes."""
    placed = sharding.shard(_table(spark, data_dir, "documents"), SHARDS, fresh_path(spark, "shard-map"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the multi-line passages that occur in an earlier document."""
    return line_chunks.without_repeated_chunks(_table(spark, data_dir, "documents"))


def licence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and recognised licence texts of each document."""
    found = licences.find_licences(_table(spark, data_dir, "documents"))
    starts, base = F.transform("phrases", lambda p: p["start"]), F.transform("phrases", lambda p: p["label"])
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select("doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"), joined(base).alias("base_labels"), joined(F.concat(base, "labels")).alias("labels"), "score")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of each document, and the smallest id of the near-duplicates it belongs to."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of near-equal vectors of each vector, and the smallest id of its group."""
    found = embedding_links.link_vectors(_table(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under models learned from nine tenths of them."""
    docs = _table(spark, data_dir, "documents")
    scored = suffix_tree.score_texts(docs, _fold(F.col("doc_id"), 10) != 0)
    return scored.select("doc_id", (_fold(F.col("doc_id"), 10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of four fifths of the documents."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = quality.fit(docs, labels.where(_fold(F.col("doc_id"), 5) != 0), ("n_chars",))
    held_out = (_fold(F.col("doc_id"), 5) == 0).alias("held_out")
    return quality.scored(docs, model, ("n_chars",)).select("doc_id", held_out, "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove from each source, for every order in which they can run."""
    return filter_audit.audit(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector as a code of four codebook entries, with its error and that of its label."""
    codes, books = codebooks.compress(_table(spark, data_dir, "embeddings"))
    codes = stored(codes, "vector-codes")
    joined = ",".join(str(x) for book in books for x in book.entries.ravel().tolist())
    errors = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    summed = join_lookup(codes, errors, F.col("label").eqNullSafe(F.col("of_label")))
    return summed.select("vec_id", code.alias("code"), "error", "label_error", F.lit(sha256(joined.encode()).hexdigest()).alias("codebooks_sha256"))
