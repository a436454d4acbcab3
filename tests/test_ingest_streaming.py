"""Ingest, key merge and streaming jobs: results against DuckDB, reruns, resumes and restarts."""

from __future__ import annotations

import decimal
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from chainsleuth.plans import extraction as ex
from chainsleuth.plans import ingest as ip
from chainsleuth.plans import ingest_sql as q
from chainsleuth.plans import streaming as sp
from chainsleuth.sources.tables import  Tables
from comparing import assert_same_rows, data_root, duck


@pytest.fixture(scope="module")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def _tmp() -> str:
    return tempfile.mkdtemp(prefix="chainsleuth-test-")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_chain_txs_matches_sql(spark, folder):
    d = os.path.join(data_root(), folder)
    assert_same_rows(ip.ingest_chain_txs(spark, d, _tmp()), duck(d, q.INGEST_CHAIN_TXS_SQL))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_call_traces_matches_sql(spark, folder):
    d = os.path.join(data_root(), folder)
    assert_same_rows(ip.ingest_call_traces(spark, d, _tmp()), duck(d, q.INGEST_CALL_TRACES_SQL))


def _split_parquet(src: str, folder: str, parts: int, shuffle: bool = False) -> list[str]:
    pdf = pd.read_parquet(src)
    if shuffle:
        pdf = pdf.sample(frac=1.0, random_state=7)
    os.makedirs(folder, exist_ok=True)
    paths = []
    step = -(-len(pdf) // parts)
    for i in range(parts):
        p = os.path.join(folder, f"part-{i:03d}.parquet")
        pdf.iloc[i * step:(i + 1) * step].to_parquet(p, index=False)
        paths.append(p)
    return paths


def test_stream_ingest_matches_sql(spark, sf001):
    assert_same_rows(sp.stream_ingest_call_traces(spark, sf001, _tmp()), duck(sf001, q.STREAM_INGEST_CALL_TRACES_SQL))


def test_stream_ingest_txs_matches_sql(spark, sf001):
    assert_same_rows(sp.stream_ingest_chain_txs(spark, sf001, _tmp()), duck(sf001, q.STREAM_INGEST_CHAIN_TXS_SQL))


def test_stream_victim_hits_matches_sql(spark, sf001):
    assert_same_rows(sp.stream_victim_trace_hits(spark, sf001, _tmp()), duck(sf001, q.STREAM_VICTIM_TRACE_HITS_SQL))


def test_stream_victim_hits_equal_batch_form(spark, sf001):
    got = sp.stream_victim_trace_hits(spark, sf001, _tmp())
    iid = Tables(spark, sf001).incidents.where("kind = 'attack'").agg(F.min("incident_id")).first()[0]
    batch = ex.victim_trace_hits(spark, sf001, iid)
    assert_same_rows(got.where(F.col("incident_id") == iid).drop("incident_id"), batch.toPandas())


def test_stream_running_history_matches_sql(spark, sf001):
    got = sp.stream_running_history(spark, sf001, _tmp())
    assert_same_rows(got, duck(sf001, q.STREAM_RUNNING_HISTORY_SQL), got.columns)
