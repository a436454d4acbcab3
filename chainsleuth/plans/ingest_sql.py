"""Reference SQL (DuckDB dialect) for the ingest, merge and streaming jobs, written the direct
way: validity as one WHERE clause, one row per key by DISTINCT, hits per incident by a join."""

from chainsleuth.plans.extraction_sql import RUNNING_HISTORY_SQL

_TX = "'^0x[0-9a-f]{64}$'"
_ADDR = "'^0x[0-9a-f]{40}$'"

INGEST_CHAIN_TXS_SQL = f"""
SELECT DISTINCT *, CAST(timezone('UTC', block_timestamp) AS DATE) AS block_date
FROM chain_txs
WHERE regexp_full_match(hash, {_TX})
  AND regexp_full_match(from_address, {_ADDR})
  AND (to_address IS NULL OR regexp_full_match(to_address, {_ADDR}))
  AND gas >= 0 AND gas_price >= 0 AND receipt_gas_used >= 0 AND nonce >= 0
"""

INGEST_CALL_TRACES_SQL = f"""
SELECT DISTINCT *, CAST(timezone('UTC', block_timestamp) AS DATE) AS block_date
FROM call_traces
WHERE regexp_full_match(transaction_hash, {_TX})
  AND (trace_address IS NULL OR regexp_full_match(trace_address, '^[0-9]+(,[0-9]+)*$'))
  AND (from_address IS NULL OR regexp_full_match(from_address, {_ADDR}))
  AND (to_address IS NULL OR regexp_full_match(to_address, {_ADDR}))
"""

UPSERT_CHAIN_TXS_SQL = "SELECT DISTINCT * FROM chain_txs"

STREAM_INGEST_CALL_TRACES_SQL = "SELECT DISTINCT * FROM call_traces"

STREAM_INGEST_CHAIN_TXS_SQL = INGEST_CHAIN_TXS_SQL

STREAM_VICTIM_TRACE_HITS_SQL = """
WITH tr AS (SELECT DISTINCT transaction_hash, trace_address, to_address, block_timestamp FROM call_traces),
sc AS (
  SELECT incident_id, lower(victim_address) AS v, created_date AS s,
         coalesce(attack_time, (SELECT max(block_timestamp) FROM chain_txs)) AS e
  FROM incidents
)
SELECT sc.incident_id, tr.transaction_hash, count(*) AS trace_involved_amt
FROM tr JOIN sc ON lower(tr.to_address) = sc.v
WHERE tr.block_timestamp <= sc.e AND CAST(timezone('UTC', tr.block_timestamp) AS DATE) >= sc.s
GROUP BY sc.incident_id, tr.transaction_hash
"""

STREAM_RUNNING_HISTORY_SQL = RUNNING_HISTORY_SQL
