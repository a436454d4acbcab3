"""Declared schemas of the input tables and one reader for all of them.

Tables are read with their declared schema (no inference), so a changed upstream type fails
loudly instead of silently changing results. Parquet scans push filters and prune columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CHAIN_TXS = T.StructType([
    T.StructField("hash", T.StringType()),
    T.StructField("from_address", T.StringType()),
    T.StructField("to_address", T.StringType()),
    T.StructField("block_timestamp", T.TimestampType()),
    T.StructField("block_number", T.LongType()),
    T.StructField("gas", T.LongType()),
    T.StructField("gas_price", T.LongType()),
    T.StructField("receipt_cumulative_gas_used", T.LongType()),
    T.StructField("receipt_gas_used", T.LongType()),
    T.StructField("value", T.DecimalType(38, 0)),
    T.StructField("nonce", T.LongType()),
    T.StructField("transaction_type", T.IntegerType()),
])

CALL_TRACES = T.StructType([
    T.StructField("transaction_hash", T.StringType()),
    T.StructField("trace_address", T.StringType()),
    T.StructField("from_address", T.StringType()),
    T.StructField("to_address", T.StringType()),
    T.StructField("block_timestamp", T.TimestampType()),
    T.StructField("block_number", T.LongType()),
    T.StructField("trace_type", T.StringType()),
    T.StructField("call_type", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("error", T.StringType()),
])

CONTRACT_CREATIONS = T.StructType([
    T.StructField("contract_address", T.StringType()),
    T.StructField("deployer_address", T.StringType()),
    T.StructField("block_timestamp", T.TimestampType()),
    T.StructField("block_number", T.LongType()),
])

INCIDENTS = T.StructType([
    T.StructField("incident_id", T.LongType()),
    T.StructField("victim_name", T.StringType()),
    T.StructField("victim_address", T.StringType()),
    T.StructField("created_date", T.DateType()),
    T.StructField("attack_time", T.TimestampType()),
    T.StructField("kind", T.StringType()),
    T.StructField("fold", T.IntegerType()),
])

SUSPECT_LIST = T.StructType([T.StructField("sus_tx", T.StringType())])

# The 37 raw feature columns of an exported feature file, in export order.
EXPORT_FEATURE_FIELDS = [
    ("transaction_hash", T.StringType()),
    ("trace_involved_amt", T.LongType()),
    ("from_address", T.StringType()),
    ("to_address", T.StringType()),
    ("block_timestamp", T.StringType()),
    ("gas", T.LongType()),
    ("gas_price", T.LongType()),
    ("receipt_cumulative_gas_used", T.LongType()),
    ("receipt_gas_used", T.LongType()),
    ("value", T.DecimalType(38, 0)),
    ("nonce", T.LongType()),
    ("transaction_type", T.IntegerType()),
    ("rn", T.LongType()),
    ("contract_block_involved", T.LongType()),
    ("contract_tx_count", T.LongType()),
    ("contract_block_per_tx", T.DoubleType()),
    ("contract_main_active_days", T.LongType()),
    ("sender_block_involved", T.LongType()),
    ("sender_tx_count", T.LongType()),
    ("sender_block_per_tx", T.DoubleType()),
    ("sender_main_active_days", T.LongType()),
    ("contract_interact", T.LongType()),
    ("add_feat_hash", T.StringType()),
    ("sender_tx_count_call_contract", T.LongType()),
    ("sender_days_call_contract", T.LongType()),
    ("trace_amt", T.LongType()),
    ("distinct_sender_in_contract", T.LongType()),
    ("contract_lifetime_days", T.LongType()),
    ("contract_lifetime_block", T.LongType()),
    ("distinct_contract_sender_called", T.LongType()),
    ("sender_lifetime_days", T.LongType()),
    ("sender_lifetime_block", T.LongType()),
    ("contract_involved_amt", T.LongType()),
    ("max_breadth", T.LongType()),
    ("depth", T.LongType()),
    ("distinct_was_called_in_sample", T.LongType()),
    ("distinct_sender_call_in_sample", T.LongType()),
]

FEATURE_EXPORTS = T.StructType(
    [T.StructField("source_file", T.StringType())]
    + [T.StructField(n, t) for n, t in EXPORT_FEATURE_FIELDS]
)

SCORED_TXS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("fold", T.IntegerType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("transaction_hash", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("predicted", T.IntegerType()),
])

FOLD_IMPORTANCES = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("fold", T.IntegerType()),
    T.StructField("feature", T.StringType()),
    T.StructField("importance", T.DoubleType()),
])

OPCODE_LISTINGS = T.StructType([
    T.StructField("listing_id", T.LongType()),
    T.StructField("contract_address", T.StringType()),
    T.StructField("opcodes", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

SCHEMAS = {
    "chain_txs": CHAIN_TXS,
    "call_traces": CALL_TRACES,
    "contract_creations": CONTRACT_CREATIONS,
    "incidents": INCIDENTS,
    "suspect_list": SUSPECT_LIST,
    "feature_exports": FEATURE_EXPORTS,
    "scored_txs": SCORED_TXS,
    "fold_importances": FOLD_IMPORTANCES,
    "opcode_listings": OPCODE_LISTINGS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy access to the tables of one data folder: ``Tables(spark, dir).chain_txs``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
