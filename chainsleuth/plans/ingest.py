"""Ingest and merge jobs over the raw chain_txs and call_traces feeds of a data folder.

Each job writes its tables to a new folder under the session's shared folder
(``spark.checkpoint.dir``) and returns the written result, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainsleuth.session import ensure_session_defaults, fresh_path
from chainsleuth.sources import ingest as ing
from chainsleuth.sources.tables import Tables


def ingest_chain_txs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid transactions once per hash, partitioned by UTC block_date; invalid ones quarantined."""
    ensure_session_defaults(spark)
    out = out_dir or fresh_path(spark, "ingest-chain-txs")
    checked = ing.validate_chain_txs(Tables(spark, data_dir).chain_txs)
    return ing.ingest(checked, ing.CHAIN_TX_KEY, f"{out}/table", f"{out}/quarantine")


def ingest_call_traces(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid traces once per (transaction_hash, trace_address), partitioned by block_date."""
    ensure_session_defaults(spark)
    out = out_dir or fresh_path(spark, "ingest-call-traces")
    checked = ing.validate_call_traces(Tables(spark, data_dir).call_traces)
    return ing.ingest(checked, ing.CALL_TRACE_KEY, f"{out}/table", f"{out}/quarantine")


def upsert_chain_txs(spark: SparkSession, data_dir: str, k: int = 4, root: str | None = None) -> DataFrame:
    """The target keyed by hash after merging the feed as ``k`` consecutive batches."""
    ensure_session_defaults(spark)
    target_root = root or fresh_path(spark, "upsert-chain-txs")
    batched = ing.file_order_batches(Tables(spark, data_dir).chain_txs, k)
    return ing.merge_batches(batched, target_root, ing.CHAIN_TX_KEY, k)
