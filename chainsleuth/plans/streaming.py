"""Streaming jobs over the feeds of a data folder, run to the end of the available input.

Sinks, stores and checkpoints go to a new folder under the session's shared folder unless one
is given; running a job again on the same folder resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainsleuth.operators import scope as sc
from chainsleuth.session import ensure_session_defaults, fresh_path
from chainsleuth.sources.tables import CALL_TRACES, CHAIN_TXS, Tables, table_path
from chainsleuth.streaming import jobs


def stream_ingest_call_traces(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Call traces streamed in file order, each (transaction_hash, trace_address) kept once."""
    ensure_session_defaults(spark)
    out = out_dir or fresh_path(spark, "stream-call-traces")
    jobs.distinct_traces_stream(spark, table_path(data_dir, "call_traces"), f"{out}/table", f"{out}/checkpoint")
    return spark.read.schema(CALL_TRACES).parquet(f"{out}/table")


def stream_ingest_chain_txs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid transactions streamed in file order, each hash kept once; invalid rows are quarantined."""
    ensure_session_defaults(spark)
    out = out_dir or fresh_path(spark, "stream-chain-txs")
    jobs.valid_txs_stream(spark, table_path(data_dir, "chain_txs"), out)
    return spark.read.schema(f"{CHAIN_TXS.toDDL()}, block_date date").parquet(f"{out}/table")


def stream_victim_trace_hits(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per incident and transaction, the in-scope traces calling the victim, counted as they stream in."""
    ensure_session_defaults(spark)
    out = out_dir or fresh_path(spark, "stream-victim-hits")
    t = Tables(spark, data_dir)
    scopes = sc.incident_scopes(t.incidents, sc.latest_timestamp(t.chain_txs))
    jobs.victim_hits_stream(spark, table_path(data_dir, "call_traces"), scopes, f"{out}/hits", f"{out}/checkpoint")
    return jobs.hits_per_transaction(spark, f"{out}/hits")


def stream_running_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Point-in-time history features kept current as transactions stream in, late rows included."""
    ensure_session_defaults(spark)
    out = out_dir or fresh_path(spark, "stream-running-history")
    jobs.running_history_stream(
        spark, table_path(data_dir, "chain_txs"), f"{out}/store", f"{out}/results", f"{out}/checkpoint"
    )
    return jobs.latest_history(spark, f"{out}/results")
