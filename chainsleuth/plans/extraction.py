"""Feature-extraction jobs over a data folder holding chain_txs, call_traces and incidents.

Each job takes ``(spark, data_dir)`` plus keyword parameters and returns a lazy DataFrame.
Single-victim jobs default to the attacked incident with the smallest id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainsleuth.operators import contracts
from chainsleuth.operators import features as ft
from chainsleuth.operators import history
from chainsleuth.operators import scope as sc
from chainsleuth.operators import traces as tr
from chainsleuth.session import ensure_session_defaults, fresh_path
from chainsleuth.sources import exports as ex
from chainsleuth.sources.tables import Tables


def _scope(spark: SparkSession, data_dir: str, incident_id: int | None):
    ensure_session_defaults(spark)
    t = Tables(spark, data_dir)
    return t, sc.incident_scope(t.incidents, t.chain_txs, incident_id)


def scope_filter(spark: SparkSession, data_dir: str, incident_id: int | None = None) -> DataFrame:
    """Distinct in-scope transactions of one incident, all columns."""
    t, s = _scope(spark, data_dir, incident_id)
    return sc.scope_filter(t.chain_txs, s)


def victim_trace_hits(spark: SparkSession, data_dir: str, incident_id: int | None = None) -> DataFrame:
    """Per transaction, the in-scope traces that call the victim contract."""
    t, s = _scope(spark, data_dir, incident_id)
    return sc.victim_trace_hits(t.call_traces, s)


def victim_recent_transactions(spark: SparkSession, data_dir: str, incident_id: int | None = None, limit: int = sc.SAMPLE_LIMIT) -> DataFrame:
    """The newest in-scope victim-touching transactions, ranked newest first."""
    t, s = _scope(spark, data_dir, incident_id)
    return sc.recent_transactions(t.chain_txs, sc.victim_trace_hits(t.call_traces, s), s, limit)


def rank_slice(spark: SparkSession, data_dir: str, incident_id: int | None = None, first: int = 1, last: int = 500) -> DataFrame:
    """A band of ranks of the recent-transaction sample."""
    return sc.rank_slice(victim_recent_transactions(spark, data_dir, incident_id), first, last).select(
        "transaction_hash", "block_timestamp", "rn"
    )


def _sample_and_history(spark, data_dir, incident_id):
    t, s = _scope(spark, data_dir, incident_id)
    sample = ft.materialize(sc.recent_transactions(t.chain_txs, sc.victim_trace_hits(t.call_traces, s), s))
    hist = history.history_features(t.chain_txs.where(F.col("block_timestamp") <= F.lit(s.end)), ft.sample_points(sample))
    return t, s, sample, hist.withColumnRenamed("hash", "transaction_hash")


def contract_history(spark: SparkSession, data_dir: str, incident_id: int | None = None) -> DataFrame:
    """Blocks, transactions and active days of the called contract up to each sample transaction."""
    *_, hist = _sample_and_history(spark, data_dir, incident_id)
    return hist.select("transaction_hash", "contract_block_involved", "contract_tx_count", "contract_block_per_tx", "contract_main_active_days")


def sender_history(spark: SparkSession, data_dir: str, incident_id: int | None = None) -> DataFrame:
    """Blocks, transactions and active days of the sender up to each sample transaction."""
    *_, hist = _sample_and_history(spark, data_dir, incident_id)
    return hist.select("transaction_hash", "sender_block_involved", "sender_tx_count", "sender_block_per_tx", "sender_main_active_days")


def contract_callers(spark: SparkSession, data_dir: str, incident_id: int | None = None) -> DataFrame:
    """Distinct callers and lifetime of the called contract up to each sample transaction."""
    *_, hist = _sample_and_history(spark, data_dir, incident_id)
    return hist.select("transaction_hash", "distinct_sender_in_contract", "contract_lifetime_days", "contract_lifetime_block")


def sender_contracts(spark: SparkSession, data_dir: str, incident_id: int | None = None) -> DataFrame:
    """Distinct contracts called and lifetime of the sender up to each sample transaction."""
    *_, hist = _sample_and_history(spark, data_dir, incident_id)
    return hist.select("transaction_hash", "distinct_contract_sender_called", "sender_lifetime_days", "sender_lifetime_block")


def sender_calls_contract(spark: SparkSession, data_dir: str, incident_id: int | None = None) -> DataFrame:
    """Count and distinct days of the sender's calls to this contract up to each sample transaction."""
    *_, hist = _sample_and_history(spark, data_dir, incident_id)
    return hist.select("transaction_hash", "sender_tx_count_call_contract", "sender_days_call_contract")


def contract_interact(spark: SparkSession, data_dir: str, incident_id: int | None = None) -> DataFrame:
    """Order of each sample transaction among the sample's transactions to the same contract."""
    return sc.contract_interact(victim_recent_transactions(spark, data_dir, incident_id))


def _sample_traces(spark, data_dir, incident_id):
    t, s = _scope(spark, data_dir, incident_id)
    sample = ft.materialize(sc.recent_transactions(t.chain_txs, sc.victim_trace_hits(t.call_traces, s), s))
    scoped = sc.distinct_traces(t.call_traces.where(sc.in_scope(s)))
    return tr.sample_trace_features(scoped, sample)


def trace_amount(spark: SparkSession, data_dir: str, incident_id: int | None = None) -> DataFrame:
    """Distinct in-scope traces of each victim-touching transaction, whatever their callee."""
    t, s = _scope(spark, data_dir, incident_id)
    hits = sc.victim_trace_hits(t.call_traces, s).select("transaction_hash")
    scoped = sc.distinct_traces(t.call_traces.where(sc.in_scope(s)))
    return scoped.join(hits, "transaction_hash", "left_semi").groupBy("transaction_hash").agg(
        F.count(F.lit(1)).alias("trace_amt")
    )


def distinct_callers_in_tx(spark: SparkSession, data_dir: str, incident_id: int | None = None) -> DataFrame:
    """Distinct addresses that called the transaction's contract inside each sample transaction."""
    return _sample_traces(spark, data_dir, incident_id).where(F.col("n_upto") > 0).select(
        "transaction_hash", "distinct_was_called_in_sample"
    )


def distinct_callees_in_tx(spark: SparkSession, data_dir: str, incident_id: int | None = None) -> DataFrame:
    """Distinct addresses the transaction's contract called inside each sample transaction."""
    return _sample_traces(spark, data_dir, incident_id).where(F.col("n_upto") > 0).select(
        "transaction_hash", "distinct_sender_call_in_sample"
    )


def addresses_involved(spark: SparkSession, data_dir: str, incident_id: int | None = None) -> DataFrame:
    """Distinct addresses at either end of each sample transaction's in-scope traces."""
    return _sample_traces(spark, data_dir, incident_id).select("transaction_hash", "contract_involved_amt")


def trace_tree_shape(spark: SparkSession, data_dir: str, incident_id: int | None = None) -> DataFrame:
    """Widest child position and deepest nesting of each sample transaction's call tree."""
    return _sample_traces(spark, data_dir, incident_id).select(
        "transaction_hash", "max_breadth", F.col("depth").cast("int").alias("depth")
    )


def victim_feature_table(spark: SparkSession, data_dir: str, incident_id: int | None = None, limit: int = sc.SAMPLE_LIMIT) -> DataFrame:
    """The 37 point-in-time features of one victim's most recent in-scope transactions."""
    t, s = _scope(spark, data_dir, incident_id)
    return ex.saved(ft.victim_feature_table(t.chain_txs, t.call_traces, s, limit), "victim-features")


def incident_feature_tables(spark: SparkSession, data_dir: str, limit: int = sc.SAMPLE_LIMIT, path: str | None = None, incident_ids: tuple[int, ...] = ()) -> DataFrame:
    """Victim feature tables of every incident, or of ``incident_ids``, with incident_id and victim_name.

    They are written under ``path``, one file per victim; there, the files of earlier runs stay and
    those of this run take their victims' place.
    """
    ensure_session_defaults(spark)
    t = Tables(spark, data_dir)
    incidents = t.incidents.where(F.col("incident_id").isin(*incident_ids)) if incident_ids else t.incidents
    tables = ft.incident_feature_tables(t.chain_txs, t.call_traces, incidents, limit)
    return ex.saved_run(tables, path or fresh_path(spark, "incident-features"), "victim_name")


def running_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point-in-time history features of every transaction of the feed."""
    ensure_session_defaults(spark)
    return history.running_history(Tables(spark, data_dir).chain_txs)


def all_tx_trace_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call-tree features of every transaction of the trace table."""
    ensure_session_defaults(spark)
    t = Tables(spark, data_dir)
    return tr.all_transaction_trace_features(t.call_traces, t.chain_txs)


def fresh_contract_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """How new the called contract of every transaction is, who deployed it, and whether the call failed."""
    ensure_session_defaults(spark)
    t = Tables(spark, data_dir)
    return contracts.fresh_contract_features(t.chain_txs, t.contract_creations, t.call_traces)


def contract_callers_approx(spark: SparkSession, data_dir: str, log_size: int = 14) -> DataFrame:
    """Exact transaction count and approximate distinct senders of every contract.

    A sketch grows with its senders up to 2^log_size bytes, so that the many contracts with few
    senders cost a few bytes each; the standard error at 14 is about 0.7 %.
    """
    ensure_session_defaults(spark)
    txs = sc.distinct_txs(Tables(spark, data_dir).chain_txs.select("hash", "from_address", "to_address"))
    return txs.where(F.col("to_address").isNotNull()).groupBy("to_address").agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.hll_sketch_estimate(F.hll_sketch_agg("from_address", log_size)).alias("approx_callers"),
    )


def incident_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per incident: in-scope transactions, victim-touching ones, and listed attack transactions.

    The scope count needs no range join: distinct transactions are counted per UTC day once,
    whole days of each scope are summed from that small table, and only the last (partial) day is
    equi-joined on its date.
    """
    ensure_session_defaults(spark)
    t = Tables(spark, data_dir)
    txs = sc.distinct_txs(t.chain_txs.select("hash", "block_timestamp"))
    scopes = sc.incident_scopes(t.incidents, sc.latest_timestamp(t.chain_txs))
    scopes = scopes.withColumn("end_day", F.to_date("end_ts"))
    scopes = ft.materialize(scopes)
    daily = txs.groupBy(F.to_date("block_timestamp").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    whole_days = (
        scopes.join(daily, (daily["day"] >= scopes["start_date"]) & (daily["day"] < scopes["end_day"]), "left")
        .groupBy("incident_id").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_whole"))
    )
    last_day = (
        txs.withColumn("day", F.to_date("block_timestamp"))
        .join(scopes, F.col("day") == F.col("end_day"))
        .where((F.col("block_timestamp") <= F.col("end_ts")) & (F.col("day") >= F.col("start_date")))
        .groupBy("incident_id").agg(F.count(F.lit(1)).alias("n_last"))
    )
    labels = t.suspect_list.where(F.col("sus_tx").isNotNull()).select(F.col("sus_tx").alias("transaction_hash")).distinct()
    hits = ft.incident_candidates(t.chain_txs, t.call_traces, scopes)
    hit_stats = (
        hits.join(labels.withColumn("_listed", F.lit(1)), "transaction_hash", "left")
        .groupBy("incident_id").agg(
            F.count(F.lit(1)).alias("hit_txs"),
            F.count("_listed").alias("listed_hits"),
            F.max(F.when(F.col("_listed") == 1, F.col("block_timestamp"))).alias("last_hit_time"),
        )
    )
    return (
        scopes.join(whole_days, "incident_id", "left")
        .join(last_day, "incident_id", "left")
        .join(hit_stats, "incident_id", "left")
        .select(
            "incident_id", "victim_name",
            (F.coalesce("n_whole", F.lit(0)) + F.coalesce("n_last", F.lit(0))).cast("bigint").alias("scope_txs"),
            F.coalesce("hit_txs", F.lit(0)).cast("bigint").alias("hit_txs"),
            F.coalesce("listed_hits", F.lit(0)).cast("bigint").alias("listed_hits"),
            "last_hit_time",
        )
    )
