"""Victim scope: incident parameters, in-scope rows, victim-touching transactions and the recent sample.

A scope is (victim address V, start day S, end instant E): a row is in scope when
``block_timestamp <= E`` (to the microsecond) and ``UTC date(block_timestamp) >= S``.
The single-victim operators take the scope as literals, so both bounds reach the parquet scan
as pushed filters (and prune date partitions of day-partitioned tables).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_LIMIT = 1000

TX_COLUMNS = [
    "hash", "from_address", "to_address", "block_timestamp", "block_number", "gas", "gas_price",
    "receipt_cumulative_gas_used", "receipt_gas_used", "value", "nonce", "transaction_type",
]


@dataclass(frozen=True)
class Scope:
    incident_id: int
    victim_name: str
    victim: str  # lower-cased victim contract address
    start: dt.date
    end: dt.datetime


def distinct_txs(txs: DataFrame) -> DataFrame:
    """One row per hash: rows sharing a hash are identical copies, so keeping one is exact."""
    return txs.dropDuplicates(["hash"])


def distinct_traces(traces: DataFrame) -> DataFrame:
    """One row per (transaction_hash, trace_address); a null trace_address is the root call."""
    return traces.dropDuplicates(["transaction_hash", "trace_address"])


def latest_timestamp(txs: DataFrame):
    """Latest block_timestamp of the feed: the end of scope of incidents without an attack time."""
    return txs.agg(F.max("block_timestamp").alias("m")).first()["m"]


def default_incident_id(incidents: DataFrame) -> int:
    """The attacked incident with the smallest id: the default victim of single-victim jobs."""
    return incidents.where(F.col("kind") == "attack").agg(F.min("incident_id").alias("i")).first()["i"]


def incident_scope(incidents: DataFrame, txs: DataFrame, incident_id: int | None = None) -> Scope:
    """Parameters of one incident (one row is read to the driver)."""
    if incident_id is None:
        incident_id = default_incident_id(incidents)
    row = incidents.where(F.col("incident_id") == F.lit(incident_id)).first()
    if row is None:
        raise ValueError(f"no incident {incident_id}")
    end = row["attack_time"] if row["attack_time"] is not None else latest_timestamp(txs)
    return Scope(int(row["incident_id"]), row["victim_name"], row["victim_address"].lower(), row["created_date"], end)


def in_scope(scope: Scope, ts: str = "block_timestamp") -> Column:
    return (F.col(ts) <= F.lit(scope.end)) & (F.to_date(F.col(ts)) >= F.lit(scope.start))


def in_scope_columns(start_col: str, end_col: str, ts: str = "block_timestamp") -> Column:
    """``in_scope`` with the scope bounds taken from columns (one scope row per incident)."""
    return (F.col(ts) <= F.col(end_col)) & (F.to_date(F.col(ts)) >= F.col(start_col))


def incident_scopes(incidents: DataFrame, latest) -> DataFrame:
    """Scope of every incident as a small table: incident_id, victim_name, victim, start_date, end_ts.

    ``latest`` is the end of scope of incidents without an attack time (``latest_timestamp``).
    """
    return incidents.select(
        "incident_id", "victim_name",
        F.lower("victim_address").alias("victim"),
        F.col("created_date").alias("start_date"),
        F.coalesce(F.col("attack_time"), F.lit(latest)).alias("end_ts"),
    )


def scope_filter(txs: DataFrame, scope: Scope) -> DataFrame:
    """Distinct in-scope transactions, all columns unchanged."""
    return distinct_txs(txs.where(in_scope(scope)))


def victim_trace_hits(traces: DataFrame, scope: Scope) -> DataFrame:
    """Per transaction, the number of distinct in-scope traces whose callee is the victim."""
    hits = traces.where((F.col("to_address") == F.lit(scope.victim)) & in_scope(scope))
    return (
        distinct_traces(hits.select("transaction_hash", "trace_address"))
        .groupBy("transaction_hash")
        .agg(F.count(F.lit(1)).alias("trace_involved_amt"))
    )


def recent_transactions(txs: DataFrame, hits: DataFrame, scope: Scope, limit: int = SAMPLE_LIMIT) -> DataFrame:
    """The ``limit`` newest in-scope transactions with victim hits, rn = 1 for the newest.

    Top-k runs as a per-partition bounded sort plus a merge (TakeOrdered); only the k rows are
    numbered, so no global window over the feed is needed. Ties on time go by hash ascending.
    """
    candidates = scope_filter(txs, scope).join(hits.select("transaction_hash").withColumnRenamed("transaction_hash", "hash"), "hash", "left_semi")
    top = candidates.orderBy(F.col("block_timestamp").desc(), F.col("hash").asc()).limit(limit)
    rank = Window.orderBy(F.col("block_timestamp").desc(), F.col("hash").asc())
    return (
        top.join(hits.withColumnRenamed("transaction_hash", "hash"), "hash")
        .withColumn("rn", F.row_number().over(rank))
        .select(
            F.col("hash").alias("transaction_hash"), "trace_involved_amt",
            *[c for c in TX_COLUMNS if c != "hash"], "rn",
        )
    )


def rank_slice(sample: DataFrame, first: int, last: int) -> DataFrame:
    """Rows of the sample with first <= rn <= last."""
    return sample.where(F.col("rn").between(first, last))


def contract_interact(sample: DataFrame, group: tuple[str, ...] = ()) -> DataFrame:
    """Position of each sample row among the sample's rows to the same contract, oldest first."""
    w = Window.partitionBy(*group, "to_address").orderBy("block_timestamp", "transaction_hash")
    return sample.select(*group, "transaction_hash", "to_address", F.row_number().over(w).alias("contract_interact"))
