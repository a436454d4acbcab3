"""The 37-column point-in-time feature table of a victim's recent transactions, for one or all incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainsleuth.operators import history, scope as sc, traces as tr
from chainsleuth.session import fresh_path

FEATURE_TABLE_COLUMNS = [
    "transaction_hash", "trace_involved_amt", "from_address", "to_address", "block_timestamp", "gas",
    "gas_price", "receipt_cumulative_gas_used", "receipt_gas_used", "value", "nonce", "transaction_type",
    "rn", "contract_block_involved", "contract_tx_count", "contract_block_per_tx",
    "contract_main_active_days", "sender_block_involved", "sender_tx_count", "sender_block_per_tx",
    "sender_main_active_days", "contract_interact", "add_feat_hash", "sender_tx_count_call_contract",
    "sender_days_call_contract", "trace_amt", "distinct_sender_in_contract", "contract_lifetime_days",
    "contract_lifetime_block", "distinct_contract_sender_called", "sender_lifetime_days",
    "sender_lifetime_block", "contract_involved_amt", "max_breadth", "depth",
    "distinct_was_called_in_sample", "distinct_sender_call_in_sample",
]


def materialize(df: DataFrame) -> DataFrame:
    """Write a many-times-used frame (a sample) once to the shared folder and read it back.

    Later branches neither recompute it nor lose it with an executor, and joins see its true size.
    """
    path = fresh_path(df.sparkSession, "sample")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sample_points(sample: DataFrame) -> DataFrame:
    """Sample rows as history probe points: rows with a callee, keyed by hash."""
    return sample.where(F.col("to_address").isNotNull()).select(
        F.col("transaction_hash").alias("hash"), "from_address", "to_address", "block_timestamp"
    )


def _assemble(sample: DataFrame, hist: DataFrame, interact: DataFrame, trace_feats: DataFrame, group: tuple[str, ...]) -> DataFrame:
    keys = [*group[:1], "transaction_hash"]
    h = hist.select(F.col("hash").alias("transaction_hash"), *history.HISTORY_COLUMNS)
    joined = (
        sample.where(F.col("to_address").isNotNull())
        .join(h, "transaction_hash")
        .join(interact.drop("to_address"), keys)
        .join(trace_feats.where(F.col("n_upto") > 0).drop("n_upto"), keys, "left")
        .withColumn("add_feat_hash", F.col("transaction_hash"))
        .withColumn("depth", F.col("depth").cast("int"))
    )
    return joined.select(*group, *FEATURE_TABLE_COLUMNS)


def victim_feature_table(txs: DataFrame, traces: DataFrame, scope: sc.Scope, limit: int = sc.SAMPLE_LIMIT) -> DataFrame:
    """Features of the ``limit`` most recent in-scope transactions that touched the victim.

    Rows with a null callee are dropped; history features see every earlier transaction up to the
    end of scope (no start bound), trace features only in-scope traces.
    """
    hits = sc.victim_trace_hits(traces, scope)
    sample = materialize(sc.recent_transactions(txs, hits, scope, limit))
    hist = history.history_features(txs.where(F.col("block_timestamp") <= F.lit(scope.end)), sample_points(sample))
    interact = sc.contract_interact(sample)
    scoped_traces = sc.distinct_traces(traces.where(sc.in_scope(scope)))
    trace_feats = tr.sample_trace_features(scoped_traces, sample)
    return _assemble(sample, hist, interact, trace_feats, ())


def incident_candidates(txs: DataFrame, traces: DataFrame, scopes: DataFrame) -> DataFrame:
    """Distinct in-scope transactions with victim hits, for every incident at once.

    Traces are equi-joined to the incident list on the victim address, cut to each incident's scope and counted per (incident, hash).
    """
    s = scopes
    t = traces.select("transaction_hash", "trace_address", "to_address", "block_timestamp")
    hits = (
        t.join(s, t["to_address"] == s["victim"])
        .where((F.col("block_timestamp") <= F.col("end_ts")) & (F.to_date("block_timestamp") >= F.col("start_date")))
        .dropDuplicates(["incident_id", "transaction_hash", "trace_address"])
        .groupBy("incident_id", "transaction_hash")
        .agg(F.count(F.lit(1)).alias("trace_involved_amt"))
    )
    return (
        sc.distinct_txs(txs)
        .withColumnRenamed("hash", "transaction_hash")
        .join(hits, "transaction_hash")
        .join(s.select("incident_id", "victim_name", "start_date", "end_ts"), "incident_id")
        .where((F.col("block_timestamp") <= F.col("end_ts")) & (F.to_date("block_timestamp") >= F.col("start_date")))
    )


def incident_samples(txs: DataFrame, traces: DataFrame, scopes: DataFrame, limit: int = sc.SAMPLE_LIMIT) -> DataFrame:
    """The newest ``limit`` candidates of every incident, rn = 1 for the newest.

    The ranked window with a filter on rn is planned as a per-partition group limit before the
    shuffle, so at most ``limit`` rows per incident and input partition are exchanged.
    """
    cand = incident_candidates(txs, traces, scopes)
    w = Window.partitionBy("incident_id").orderBy(F.col("block_timestamp").desc(), F.col("transaction_hash").asc())
    return cand.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= limit)


def incident_feature_tables(txs: DataFrame, traces: DataFrame, incidents: DataFrame, limit: int = sc.SAMPLE_LIMIT) -> DataFrame:
    """Victim feature tables of every incident, prefixed by incident_id and victim_name.

    History features depend only on (address, time), not on the incident, so they are computed
    once for the union of all samples' addresses.
    """
    latest = sc.latest_timestamp(txs)
    scopes = materialize(sc.incident_scopes(incidents, latest))
    sample = materialize(incident_samples(txs, traces, scopes, limit))
    points = sample_points(sample).dropDuplicates(["hash"])
    hist = history.history_features(txs, points)
    interact = sc.contract_interact(sample, group=("incident_id",))
    trace_feats = tr.sample_trace_features(sc.distinct_traces(traces), sample, group=("incident_id",))
    return _assemble(sample, hist, interact, trace_feats, ("incident_id", "victim_name"))
