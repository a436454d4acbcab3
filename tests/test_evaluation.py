"""Evaluation jobs against SQL, and error-analysis tables against brute-force pandas versions."""

from __future__ import annotations

import math

import numpy as np
import pytest

from chainsleuth.operators import evaluate as ev
from chainsleuth.plans import evaluation as jobs
from chainsleuth.plans import evaluation_sql as q
from comparing import assert_same_rows, duck

CASES = [
    ("outcome_label", q.OUTCOME_LABEL_SQL),
    ("outcome_counts", q.OUTCOME_COUNTS_SQL),
    ("fold_metrics", q.FOLD_METRICS_SQL),
    ("fold_metrics_mean", q.FOLD_METRICS_MEAN_SQL),
    ("importance_mean", q.IMPORTANCE_MEAN_SQL),
    ("roc_curve", q.ROC_CURVE_SQL),
    ("roc_auc", q.ROC_AUC_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, sf001), duck(sf001, sql))


@pytest.fixture(scope="module")
def analysis(spark, sf001):
    return jobs._analysis(spark, sf001, "rf50").toPandas()


def _first_tp(pdf):
    tp = pdf[pdf.outcome == "TP"].sort_values(["block_timestamp", "transaction_hash"])
    return tp.groupby("source_file").head(1).set_index("source_file")


def test_first_true_positive_brute_force(spark, sf001, analysis):
    got = {r["source_file"]: r["transaction_hash"] for r in jobs.first_true_positive(spark, sf001).collect()}
    want = _first_tp(analysis)["transaction_hash"].to_dict()
    assert got == want


def test_tp_fp_distance_brute_force(spark, sf001, analysis):
    got = jobs.tp_fp_distance(spark, sf001).toPandas()
    first = _first_tp(analysis)
    want = {}
    for f, rows in analysis[analysis.outcome == "FP"].groupby("source_file"):
        if f not in first.index:
            continue
        for feat in ev.ANALYSIS_FEATURES:
            d = (rows[feat].astype(float) - float(first.loc[f, feat])).abs().dropna()
            want[(f, feat)] = d.mean() if len(d) else None
    assert len(got) == len(want)
    for r in got.itertuples():
        w = want[(r.source_file, r.feature)]
        if w is None or (isinstance(w, float) and math.isnan(w)):
            assert r.mean_abs_distance is None or math.isnan(r.mean_abs_distance)
        else:
            assert abs(r.mean_abs_distance - w) <= 1e-9 * max(1.0, abs(w))
    for f, g in got.groupby("source_file"):
        assert sorted(g["rank"]) == list(range(1, len(ev.ANALYSIS_FEATURES) + 1))


def test_topn_and_per_tx(spark, sf001):
    top = jobs.ranked_features_topn(spark, sf001, n=5, excluded=("depth",)).toPandas()
    assert (top.groupby("source_file")["rank"].max() <= 5).all()
    assert "depth" not in set(top.feature)
    per = jobs.tp_fp_rank_per_tx(spark, sf001).toPandas()
    assert (per.groupby(["source_file", "fp_hash"]).size() == len(ev.ANALYSIS_FEATURES)).all()


def test_histogram_brute_force(spark, sf001, analysis):
    feat = jobs.DEFAULT_FEATURE
    got = jobs.outcome_histogram(spark, sf001, feature=feat, bins=30).toPandas()
    x = analysis[feat].astype(float)
    lo, hi = x.min(), x.max()
    ok = analysis[x.notna()]
    b = np.minimum(np.floor(30 * (ok[feat].astype(float) - lo) / (hi - lo)), 29).astype(int)
    want = ok.assign(bin=b).groupby(["outcome", "bin"]).size().to_dict()
    assert {(r.outcome, r.bin): r.n for r in got.itertuples()} == want


def test_density_brute_force(spark, sf001, analysis):
    feat = jobs.DEFAULT_FEATURE
    got = jobs.outcome_density(spark, sf001, feature=feat, grid=50).toPandas().sort_values("grid_index")
    v = analysis[(analysis.outcome == "TN")][feat].dropna().astype(float).to_numpy()
    h = v.std(ddof=1) * len(v) ** (-0.2)
    g = np.linspace(v.min(), v.max(), 50)
    dens = np.exp(-0.5 * ((g[:, None] - v[None, :]) / h) ** 2).mean(axis=1) / (h * math.sqrt(2 * math.pi))
    assert np.allclose(got.density.to_numpy(), dens, rtol=1e-9, atol=1e-12)
    assert np.allclose(got.x.to_numpy(), g)


def test_roc_over_many_scores_and_ties(spark):
    rng = np.random.default_rng(4)
    score = np.concatenate([rng.random(3000) ** 8, np.repeat([0.0, 0.25, 1.0], 200)])
    actual = (rng.random(len(score)) < 0.2 + 0.5 * score).astype(int)
    rows = spark.createDataFrame([("r", 1, float(s), int(a)) for s, a in zip(score, actual)], "run_id string, fold int, score double, actual int")
    points = {r["threshold"]: (r["tp"], r["fp"]) for r in ev.roc_curve(rows).collect()}
    assert points == {s: (int(actual[score >= s].sum()), int((1 - actual)[score >= s].sum())) for s in set(score.tolist())}
    high, low = score[actual == 1][:, None], score[actual == 0][None, :]
    assert ev.roc_auc(rows).first()["auc"] == pytest.approx(((high > low) + 0.5 * (high == low)).mean())


def test_auc_ties_and_missing_class(spark):
    rows = spark.createDataFrame(
        [("r", 1, 0.5, 1), ("r", 1, 0.5, 0), ("r", 1, 0.9, 1), ("r", 1, 0.1, 0), ("r", 2, 0.3, 0)],
        "run_id string, fold int, score double, actual int",
    )
    got = {(r["fold"]): r["auc"] for r in ev.roc_auc(rows).collect()}
    assert got[1] == pytest.approx((1 + 1 + 1 + 0.5) / 4)
    assert got[2] is None
