"""Feature extraction jobs against their direct SQL formulation, on the 0.01 scale tables."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from chainsleuth.functions.columns import packed, unpacked
from chainsleuth.plans import extraction as ex
from chainsleuth.plans import extraction_sql as q
from comparing import assert_same_rows, data_root, duck

CASES = [
    ("scope_filter", q.SCOPE_FILTER_SQL),
    ("victim_trace_hits", q.VICTIM_TRACE_HITS_SQL),
    ("victim_recent_transactions", q.VICTIM_RECENT_TRANSACTIONS_SQL),
    ("rank_slice", q.RANK_SLICE_SQL),
    ("contract_history", q.CONTRACT_HISTORY_SQL),
    ("sender_history", q.SENDER_HISTORY_SQL),
    ("contract_callers", q.CONTRACT_CALLERS_SQL),
    ("sender_contracts", q.SENDER_CONTRACTS_SQL),
    ("sender_calls_contract", q.SENDER_CALLS_CONTRACT_SQL),
    ("contract_interact", q.CONTRACT_INTERACT_SQL),
    ("trace_amount", q.TRACE_AMOUNT_SQL),
    ("distinct_callers_in_tx", q.DISTINCT_CALLERS_IN_TX_SQL),
    ("distinct_callees_in_tx", q.DISTINCT_CALLEES_IN_TX_SQL),
    ("addresses_involved", q.ADDRESSES_INVOLVED_SQL),
    ("trace_tree_shape", q.TRACE_TREE_SHAPE_SQL),
    ("victim_feature_table", q.VICTIM_FEATURE_TABLE_SQL),
    ("running_history", q.RUNNING_HISTORY_SQL),
    ("all_tx_trace_features", q.ALL_TX_TRACE_FEATURES_SQL),
    ("fresh_contract_features", q.FRESH_CONTRACT_FEATURES_SQL),
    ("incident_summary", q.INCIDENT_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, sql):
    df = getattr(ex, name)(spark, sf001)
    assert_same_rows(df, duck(sf001, sql))


def test_fresh_contracts_on_odd_rows(spark):
    odd = os.path.join(data_root(), "odd")
    assert_same_rows(ex.fresh_contract_features(spark, odd), duck(odd, q.FRESH_CONTRACT_FEATURES_SQL))


def test_incident_tables_equal_single_victim_tables(spark, sf001):
    """The all-incident form gives, per incident, exactly the single-victim feature table."""
    from chainsleuth.sources.tables import Tables

    t = Tables(spark, sf001)
    ids = [r["incident_id"] for r in t.incidents.select("incident_id").orderBy("incident_id").limit(3).collect()]
    all_tables = ex.incident_feature_tables(spark, sf001)
    for i in ids:
        one = ex.victim_feature_table(spark, sf001, incident_id=i)
        got = all_tables.where(f"incident_id = {i}").drop("incident_id", "victim_name")
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, one.collect()))


def test_approx_callers_within_bounds(spark, sf001):
    df = ex.contract_callers_approx(spark, sf001).toPandas()
    exact = duck(sf001, """
        SELECT to_address, count(DISTINCT from_address) AS exact FROM (SELECT DISTINCT * FROM chain_txs)
        WHERE to_address IS NOT NULL GROUP BY 1""")
    m = df.merge(exact, on="to_address")
    assert len(m) == len(df) == len(exact)
    for _, r in m.iterrows():
        if r.exact >= 100:
            assert abs(r.approx_callers - r.exact) <= 0.05 * r.exact
        else:
            assert abs(r.approx_callers - r.exact) <= 5


def test_packed_text_is_short_and_comes_back_unchanged(spark):
    # Made up: an address, a hash, and texts that only look like one.
    texts = ["0x" + "0a" * 20, "0x" + "f1" * 32, "0x" + "0A" * 20, "0x" + "0a" * 20 + "\n", "\0" * 20, "", "é", None]
    rows = spark.createDataFrame([(t, t) for t in texts], "text string, kept string").withColumn("text", packed("text"))
    got = rows.select("kept", F.length("text").alias("n"), unpacked("text")).collect()
    assert [r.text for r in got] == [r.kept for r in got] == texts
    assert [r.n for r in got[:2]] == [20, 32]
    assert rows.select("text").distinct().count() == len(texts)
