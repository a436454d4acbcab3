"""The drift of incident features in plain SQL."""

from __future__ import annotations

from chainsleuth.operators.hits import HIT_FEATURES
from chainsleuth.plans.extraction_sql import ALL_TX_TRACE_FEATURES_SQL, RUNNING_HISTORY_SQL

_CAST = ", ".join(f"CAST({'coalesce(max_breadth + 1, 0)' if c == 'max_breadth' else 'coalesce(depth, 0)' if c == 'depth' else c} AS DOUBLE) AS {c}" for c in HIT_FEATURES)

HIT_FEATURES_SQL = f"""
SELECT i.incident_id, i.attack_time, i.fold, tx.block_timestamp, tx.hash AS transaction_hash, {_CAST}
FROM incidents i
JOIN (SELECT to_address AS victim, transaction_hash, count(*) AS trace_involved_amt
      FROM (SELECT DISTINCT * FROM call_traces) GROUP BY 1, 2) v ON v.victim = lower(i.victim_address)
JOIN (SELECT DISTINCT * FROM chain_txs WHERE to_address IS NOT NULL) tx ON tx.hash = v.transaction_hash
JOIN ({RUNNING_HISTORY_SQL}) h ON h.hash = tx.hash
JOIN ({ALL_TX_TRACE_FEATURES_SQL}) t ON t.transaction_hash = tx.hash
WHERE CAST(tx.block_timestamp AT TIME ZONE 'UTC' AS DATE) >= i.created_date
"""

INCIDENT_FEATURE_DRIFT_SQL = f"""
WITH hits AS MATERIALIZED ({HIT_FEATURES_SQL}),
v AS (SELECT incident_id, block_timestamp >= attack_time AS later, feature, value
      FROM (UNPIVOT hits ON {', '.join(HIT_FEATURES)} INTO NAME feature VALUE value) WHERE attack_time IS NOT NULL),
steps AS (
  SELECT incident_id, feature, value,
         sum(count(*) FILTER (WHERE NOT later)) OVER upto / nullif(sum(count(*) FILTER (WHERE NOT later)) OVER every, 0) AS share_before,
         sum(count(*) FILTER (WHERE later)) OVER upto / nullif(sum(count(*) FILTER (WHERE later)) OVER every, 0) AS share_after
  FROM v GROUP BY incident_id, feature, value
  WINDOW upto AS (PARTITION BY incident_id, feature ORDER BY value), every AS (PARTITION BY incident_id, feature)
)
SELECT incident_id, feature, n_before, n_after, mean_before, mean_after, shift
FROM (SELECT incident_id, feature, count(*) FILTER (WHERE NOT later) AS n_before, count(*) FILTER (WHERE later) AS n_after,
             avg(value) FILTER (WHERE NOT later) AS mean_before, avg(value) FILTER (WHERE later) AS mean_after
      FROM v GROUP BY incident_id, feature)
JOIN (SELECT incident_id, feature, max(abs(share_before - share_after)) AS shift FROM steps GROUP BY incident_id, feature) USING (incident_id, feature)
"""
