"""Reference SQL (DuckDB dialect) for the extraction jobs, written the direct way.

These state what the jobs return with plain joins - the either-endpoint OR-join over the whole
history, correlated scopes, COUNT(DISTINCT) - so the Spark plans can be checked against an
independent formulation. Tables are views named after the tables of the data folder. The default
incident is the attacked incident with the smallest id, as in the jobs.
"""

_UTC_DAY = "CAST(timezone('UTC', {c}) AS DATE)"


def _day(c: str) -> str:
    return _UTC_DAY.format(c=c)


PARAMS = f"""
params AS (
  SELECT incident_id, victim_name, lower(victim_address) AS v, created_date AS s,
         coalesce(attack_time, (SELECT max(block_timestamp) FROM chain_txs)) AS e
  FROM incidents
  WHERE incident_id = (SELECT min(incident_id) FROM incidents WHERE kind = 'attack')
),
tx AS (SELECT DISTINCT * FROM chain_txs),
tr AS (SELECT DISTINCT * FROM call_traces),
tr_scope AS (
  SELECT tr.* FROM tr, params p
  WHERE tr.block_timestamp <= p.e AND {_day('tr.block_timestamp')} >= p.s
),
hits AS (
  SELECT transaction_hash, count(*) AS trace_involved_amt
  FROM tr_scope, params p WHERE tr_scope.to_address = p.v
  GROUP BY transaction_hash
),
scope_tx AS (
  SELECT tx.* FROM tx, params p
  WHERE tx.block_timestamp <= p.e AND {_day('tx.block_timestamp')} >= p.s
),
sample AS (
  SELECT t.hash AS transaction_hash, h.trace_involved_amt, t.from_address, t.to_address,
         t.block_timestamp, t.block_number, t.gas, t.gas_price, t.receipt_cumulative_gas_used,
         t.receipt_gas_used, t.value, t.nonce, t.transaction_type,
         CAST(row_number() OVER (ORDER BY t.block_timestamp DESC, t.hash) AS INTEGER) AS rn
  FROM scope_tx t JOIN hits h ON h.transaction_hash = t.hash
  QUALIFY rn <= 1000
),
hist AS (SELECT tx.* FROM tx, params p WHERE tx.block_timestamp <= p.e)
"""


def _with(body: str) -> str:
    return "WITH " + PARAMS + body


SCOPE_FILTER_SQL = _with("SELECT * FROM scope_tx")

VICTIM_TRACE_HITS_SQL = _with("SELECT transaction_hash, trace_involved_amt FROM hits")

VICTIM_RECENT_TRANSACTIONS_SQL = _with("SELECT * EXCLUDE (rn), rn FROM sample")

RANK_SLICE_SQL = _with("SELECT transaction_hash, block_timestamp, rn FROM sample WHERE rn BETWEEN 1 AND 500")

CONTRACT_HISTORY_SQL = _with(f"""
SELECT s.transaction_hash,
       count(DISTINCT h.block_number) AS contract_block_involved,
       count(*) AS contract_tx_count,
       count(DISTINCT h.block_number) / count(*) AS contract_block_per_tx,
       count(DISTINCT {_day('h.block_timestamp')}) AS contract_main_active_days
FROM sample s JOIN hist h
  ON (h.to_address = s.to_address OR h.from_address = s.to_address) AND h.block_timestamp <= s.block_timestamp
WHERE s.to_address IS NOT NULL
GROUP BY s.transaction_hash
""")

SENDER_HISTORY_SQL = _with(f"""
SELECT s.transaction_hash,
       count(DISTINCT h.block_number) AS sender_block_involved,
       count(*) AS sender_tx_count,
       count(DISTINCT h.block_number) / count(*) AS sender_block_per_tx,
       count(DISTINCT {_day('h.block_timestamp')}) AS sender_main_active_days
FROM sample s JOIN hist h
  ON (h.from_address = s.from_address OR h.to_address = s.from_address) AND h.block_timestamp <= s.block_timestamp
WHERE s.to_address IS NOT NULL
GROUP BY s.transaction_hash
""")

CONTRACT_CALLERS_SQL = _with(f"""
SELECT s.transaction_hash,
       count(DISTINCT h.from_address) AS distinct_sender_in_contract,
       CAST(abs(max({_day('h.block_timestamp')}) - min({_day('h.block_timestamp')})) AS INTEGER) AS contract_lifetime_days,
       max(h.block_number) - min(h.block_number) AS contract_lifetime_block
FROM sample s JOIN hist h ON h.to_address = s.to_address AND h.block_timestamp <= s.block_timestamp
GROUP BY s.transaction_hash
""")

SENDER_CONTRACTS_SQL = _with(f"""
SELECT s.transaction_hash,
       count(DISTINCT h.to_address) AS distinct_contract_sender_called,
       CAST(abs(max({_day('h.block_timestamp')}) - min({_day('h.block_timestamp')})) AS INTEGER) AS sender_lifetime_days,
       max(h.block_number) - min(h.block_number) AS sender_lifetime_block
FROM sample s JOIN hist h ON h.from_address = s.from_address AND h.block_timestamp <= s.block_timestamp
WHERE s.to_address IS NOT NULL
GROUP BY s.transaction_hash
""")

SENDER_CALLS_CONTRACT_SQL = _with(f"""
SELECT s.transaction_hash,
       count(*) AS sender_tx_count_call_contract,
       count(DISTINCT {_day('h.block_timestamp')}) AS sender_days_call_contract
FROM sample s JOIN hist h
  ON h.from_address = s.from_address AND h.to_address = s.to_address AND h.block_timestamp <= s.block_timestamp
GROUP BY s.transaction_hash
""")

CONTRACT_INTERACT_SQL = _with("""
SELECT transaction_hash, to_address,
       CAST(row_number() OVER (PARTITION BY to_address ORDER BY block_timestamp, transaction_hash) AS INTEGER) AS contract_interact
FROM sample
""")

TRACE_AMOUNT_SQL = _with("""
SELECT t.transaction_hash, count(*) AS trace_amt
FROM tr_scope t WHERE t.transaction_hash IN (SELECT transaction_hash FROM hits)
GROUP BY t.transaction_hash
""")

_SAMPLE_TRACES = """
st AS (
  SELECT s.transaction_hash, s.to_address AS c, s.block_timestamp AS t_s, t.from_address, t.to_address,
         t.block_timestamp, t.trace_address
  FROM sample s JOIN tr_scope t ON t.transaction_hash = s.transaction_hash
)
"""

DISTINCT_CALLERS_IN_TX_SQL = _with("," + _SAMPLE_TRACES + """
SELECT transaction_hash,
       count(DISTINCT CASE WHEN to_address = c THEN from_address END) AS distinct_was_called_in_sample
FROM st WHERE block_timestamp <= t_s GROUP BY transaction_hash
""")

DISTINCT_CALLEES_IN_TX_SQL = _with("," + _SAMPLE_TRACES + """
SELECT transaction_hash,
       count(DISTINCT CASE WHEN from_address = c THEN to_address END) AS distinct_sender_call_in_sample
FROM st WHERE block_timestamp <= t_s GROUP BY transaction_hash
""")

ADDRESSES_INVOLVED_SQL = _with("," + _SAMPLE_TRACES + """
SELECT transaction_hash, count(DISTINCT a) AS contract_involved_amt
FROM (SELECT transaction_hash, from_address AS a FROM st UNION SELECT transaction_hash, to_address FROM st)
GROUP BY transaction_hash
""")

TRACE_TREE_SHAPE_SQL = _with("," + _SAMPLE_TRACES + """
SELECT transaction_hash,
       max((SELECT max(TRY_CAST(x AS BIGINT)) FROM unnest(string_split(trace_address, ',')) AS u(x))) AS max_breadth,
       CAST(max(len(string_split(trace_address, ','))) AS INTEGER) AS depth
FROM st GROUP BY transaction_hash
""")

VICTIM_FEATURE_TABLE_SQL = _with(f""",
{_SAMPLE_TRACES.strip()},
ch AS ({CONTRACT_HISTORY_SQL.split(PARAMS)[1]}),
sh AS ({SENDER_HISTORY_SQL.split(PARAMS)[1]}),
cc AS ({CONTRACT_CALLERS_SQL.split(PARAMS)[1]}),
sc AS ({SENDER_CONTRACTS_SQL.split(PARAMS)[1]}),
scc AS ({SENDER_CALLS_CONTRACT_SQL.split(PARAMS)[1]}),
ci AS ({CONTRACT_INTERACT_SQL.split(PARAMS)[1]}),
ta AS (SELECT transaction_hash, count(*) AS trace_amt FROM st GROUP BY transaction_hash),
dc AS ({DISTINCT_CALLERS_IN_TX_SQL.split(_SAMPLE_TRACES)[1]}),
dd AS ({DISTINCT_CALLEES_IN_TX_SQL.split(_SAMPLE_TRACES)[1]}),
ai AS ({ADDRESSES_INVOLVED_SQL.split(_SAMPLE_TRACES)[1]}),
ts AS ({TRACE_TREE_SHAPE_SQL.split(_SAMPLE_TRACES)[1]})
SELECT s.transaction_hash, s.trace_involved_amt, s.from_address, s.to_address, s.block_timestamp, s.gas,
       s.gas_price, s.receipt_cumulative_gas_used, s.receipt_gas_used, s.value, s.nonce, s.transaction_type,
       s.rn, ch.contract_block_involved, ch.contract_tx_count, ch.contract_block_per_tx,
       ch.contract_main_active_days, sh.sender_block_involved, sh.sender_tx_count, sh.sender_block_per_tx,
       sh.sender_main_active_days, ci.contract_interact, s.transaction_hash AS add_feat_hash,
       scc.sender_tx_count_call_contract, scc.sender_days_call_contract, ta.trace_amt,
       cc.distinct_sender_in_contract, cc.contract_lifetime_days, cc.contract_lifetime_block,
       sc.distinct_contract_sender_called, sc.sender_lifetime_days, sc.sender_lifetime_block,
       ai.contract_involved_amt, ts.max_breadth, ts.depth, dc.distinct_was_called_in_sample,
       dd.distinct_sender_call_in_sample
FROM sample s
JOIN ch USING (transaction_hash) JOIN sh USING (transaction_hash) JOIN cc USING (transaction_hash)
JOIN sc USING (transaction_hash) JOIN scc USING (transaction_hash) JOIN ci USING (transaction_hash)
JOIN ta USING (transaction_hash) JOIN dc USING (transaction_hash) JOIN dd USING (transaction_hash)
JOIN ai USING (transaction_hash) JOIN ts USING (transaction_hash)
WHERE s.to_address IS NOT NULL
""")

RUNNING_HISTORY_SQL = f"""
WITH tx AS (SELECT DISTINCT * FROM chain_txs),
s AS (SELECT * FROM tx WHERE to_address IS NOT NULL),
legs_c AS (
  SELECT s.hash, count(DISTINCT h.block_number) AS contract_block_involved, count(*) AS contract_tx_count,
         count(DISTINCT h.block_number) / count(*) AS contract_block_per_tx,
         count(DISTINCT {_day('h.block_timestamp')}) AS contract_main_active_days
  FROM s JOIN tx h ON (h.to_address = s.to_address OR h.from_address = s.to_address) AND h.block_timestamp <= s.block_timestamp
  GROUP BY s.hash
),
legs_s AS (
  SELECT s.hash, count(DISTINCT h.block_number) AS sender_block_involved, count(*) AS sender_tx_count,
         count(DISTINCT h.block_number) / count(*) AS sender_block_per_tx,
         count(DISTINCT {_day('h.block_timestamp')}) AS sender_main_active_days
  FROM s JOIN tx h ON (h.from_address = s.from_address OR h.to_address = s.from_address) AND h.block_timestamp <= s.block_timestamp
  GROUP BY s.hash
),
calls AS (
  SELECT s.hash, count(DISTINCT h.from_address) AS distinct_sender_in_contract,
         CAST(abs(max({_day('h.block_timestamp')}) - min({_day('h.block_timestamp')})) AS INTEGER) AS contract_lifetime_days,
         max(h.block_number) - min(h.block_number) AS contract_lifetime_block
  FROM s JOIN tx h ON h.to_address = s.to_address AND h.block_timestamp <= s.block_timestamp
  GROUP BY s.hash
),
sends AS (
  SELECT s.hash, count(DISTINCT h.to_address) AS distinct_contract_sender_called,
         CAST(abs(max({_day('h.block_timestamp')}) - min({_day('h.block_timestamp')})) AS INTEGER) AS sender_lifetime_days,
         max(h.block_number) - min(h.block_number) AS sender_lifetime_block
  FROM s JOIN tx h ON h.from_address = s.from_address AND h.block_timestamp <= s.block_timestamp
  GROUP BY s.hash
),
pair AS (
  SELECT s.hash, count(*) AS sender_tx_count_call_contract,
         count(DISTINCT {_day('h.block_timestamp')}) AS sender_days_call_contract
  FROM s JOIN tx h ON h.from_address = s.from_address AND h.to_address = s.to_address AND h.block_timestamp <= s.block_timestamp
  GROUP BY s.hash
)
SELECT hash, contract_block_involved, contract_tx_count, contract_block_per_tx, contract_main_active_days,
       sender_block_involved, sender_tx_count, sender_block_per_tx, sender_main_active_days,
       distinct_sender_in_contract, contract_lifetime_days, contract_lifetime_block,
       distinct_contract_sender_called, sender_lifetime_days, sender_lifetime_block,
       sender_tx_count_call_contract, sender_days_call_contract
FROM legs_c JOIN legs_s USING (hash) JOIN calls USING (hash) JOIN sends USING (hash) JOIN pair USING (hash)
"""

ALL_TX_TRACE_FEATURES_SQL = """
WITH tx AS (SELECT DISTINCT hash, to_address, block_timestamp FROM chain_txs),
tr AS (SELECT DISTINCT * FROM call_traces),
j AS (SELECT tr.*, tx.to_address AS c, tx.block_timestamp AS t_s, tx.hash IS NOT NULL AND tx.to_address IS NOT NULL AS known
      FROM tr LEFT JOIN tx ON tx.hash = tr.transaction_hash),
ai AS (SELECT transaction_hash, count(DISTINCT a) AS contract_involved_amt
       FROM (SELECT transaction_hash, from_address AS a FROM tr UNION SELECT transaction_hash, to_address FROM tr)
       GROUP BY transaction_hash)
SELECT j.transaction_hash, count(*) AS trace_amt, coalesce(any_value(ai.contract_involved_amt), 0) AS contract_involved_amt,
       max((SELECT max(TRY_CAST(x AS BIGINT)) FROM unnest(string_split(trace_address, ',')) AS u(x))) AS max_breadth,
       CAST(max(len(string_split(trace_address, ','))) AS INTEGER) AS depth,
       CASE WHEN bool_or(known) THEN count(DISTINCT CASE WHEN j.block_timestamp <= t_s AND j.to_address = c THEN j.from_address END) END AS distinct_was_called_in_sample,
       CASE WHEN bool_or(known) THEN count(DISTINCT CASE WHEN j.block_timestamp <= t_s AND j.from_address = c THEN j.to_address END) END AS distinct_sender_call_in_sample,
       count(*) FILTER (WHERE status = 0) AS failed_traces
FROM j LEFT JOIN ai USING (transaction_hash)
GROUP BY j.transaction_hash
"""

FRESH_CONTRACT_FEATURES_SQL = """
WITH tx AS (SELECT DISTINCT * FROM chain_txs WHERE to_address IS NOT NULL),
made AS (SELECT DISTINCT * FROM contract_creations),
root AS (SELECT DISTINCT transaction_hash, status FROM call_traces WHERE trace_address IS NULL),
deployed AS (
  SELECT tx.hash, count(DISTINCT made.contract_address) AS n
  FROM tx JOIN made ON made.deployer_address = tx.from_address AND made.block_timestamp <= tx.block_timestamp
  GROUP BY tx.hash
)
SELECT tx.hash, c.block_timestamp AS contract_created, tx.block_number - c.block_number AS contract_age_blocks,
       coalesce(c.deployer_address = tx.from_address, false) AS deployed_by_sender,
       coalesce(d.n, 0) AS sender_deployed, root.status = 0 AS tx_failed
FROM tx LEFT JOIN made c ON c.contract_address = tx.to_address AND c.block_timestamp <= tx.block_timestamp
LEFT JOIN deployed d ON d.hash = tx.hash LEFT JOIN root ON root.transaction_hash = tx.hash
"""

INCIDENT_SUMMARY_SQL = f"""
WITH tx AS (SELECT DISTINCT * FROM chain_txs),
tr AS (SELECT DISTINCT * FROM call_traces),
p AS (SELECT incident_id, victim_name, lower(victim_address) AS v, created_date AS s,
             coalesce(attack_time, (SELECT max(block_timestamp) FROM chain_txs)) AS e FROM incidents),
scope_n AS (
  SELECT p.incident_id, count(tx.hash) AS scope_txs
  FROM p LEFT JOIN tx ON tx.block_timestamp <= p.e AND {_day('tx.block_timestamp')} >= p.s
  GROUP BY p.incident_id
),
hits AS (
  SELECT DISTINCT p.incident_id, tr.transaction_hash
  FROM p JOIN tr ON tr.to_address = p.v AND tr.block_timestamp <= p.e AND {_day('tr.block_timestamp')} >= p.s
),
hit_tx AS (
  SELECT h.incident_id, t.hash, t.block_timestamp
  FROM hits h JOIN p USING (incident_id)
  JOIN tx t ON t.hash = h.transaction_hash AND t.block_timestamp <= p.e AND {_day('t.block_timestamp')} >= p.s
),
labels AS (SELECT DISTINCT sus_tx FROM suspect_list WHERE sus_tx IS NOT NULL),
hs AS (
  SELECT incident_id, count(*) AS hit_txs, count(l.sus_tx) AS listed_hits,
         max(CASE WHEN l.sus_tx IS NOT NULL THEN block_timestamp END) AS last_hit_time
  FROM hit_tx LEFT JOIN labels l ON l.sus_tx = hit_tx.hash
  GROUP BY incident_id
)
SELECT p.incident_id, p.victim_name, scope_n.scope_txs, coalesce(hs.hit_txs, 0) AS hit_txs,
       coalesce(hs.listed_hits, 0) AS listed_hits, hs.last_hit_time
FROM p JOIN scope_n USING (incident_id) LEFT JOIN hs USING (incident_id)
"""
