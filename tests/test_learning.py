"""Folds, kNN, oversampling and forest jobs: brute-force kNN, resampling laws, split laws."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from chainsleuth.functions.columns import RATIO_DEFINITIONS, Z_LISTED
from chainsleuth.plans import learning as jobs


@pytest.fixture(scope="module")
def frame(spark, sf001):
    return jobs._frame(spark, sf001)


def _check_oversampled(spark, out, frame, k=3, balanced=True):
    pdf = out.toPandas()
    counts = frame.groupBy("fold", "is_sus").count().toPandas()
    for fold, g in pdf.groupby("fold"):
        c = counts[counts.fold == fold].set_index("is_sus")["count"]
        n_min, n_maj = int(c.get(1, 0)), int(c.get(0, 0))
        orig = g[~g.synthetic]
        assert len(orig) == n_min + n_maj
        synth = g[g.synthetic]
        assert (synth.is_sus == 1).all()
        if balanced and n_min > k and n_maj > n_min:
            assert (g.is_sus == 1).sum() == n_maj
    return pdf


def _ratios_recomputed(pdf):
    for row in pdf.head(200).itertuples():
        for name, (num, den, plus) in RATIO_DEFINITIONS.items():
            d = row.features[den] + plus
            want = None if d == 0 else row.features[num] / d
            got = row.ratios[name]
            assert (got is None and want is None) or got == pytest.approx(want)


def test_fold_split_laws(spark, sf001, frame):
    fs = jobs.fold_split(spark, sf001).toPandas()
    plain = frame.groupBy("fold", "is_sus").count().toPandas()
    for r in fs[fs.role == "test"].itertuples():
        assert r.n == int(plain[(plain.fold == r.test_fold) & (plain.is_sus == r.is_sus)]["count"].iloc[0])


def test_holdout_is_repeatable(spark, sf001):
    a = jobs.holdout_split(spark, sf001)
    b = jobs.holdout_split(spark, sf001).repartition(5)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    share = a.agg(F.avg(F.col("is_train").cast("double"))).first()[0]
    assert 0.55 < share < 0.85


def test_minmax_scale(spark, sf001):
    out = jobs.minmax_scale_train(spark, sf001, test_fold=1).toPandas()
    train = out[out.fold != 1]
    for c in Z_LISTED:
        v = train[c].dropna()
        if len(v):
            assert v.min() == pytest.approx(0.0, abs=1e-12)
            assert v.max() == pytest.approx(1.0, abs=1e-12) or v.max() == 0.0


def test_leave_one_fold_out_quality(spark, sf001):
    from chainsleuth.operators import evaluate as ev

    out = jobs.rf_leave_one_fold_out(spark, sf001)
    pdf = out.toPandas()
    assert set(pdf.columns) == {"fold", "source_file", "transaction_hash", "is_sus", "score", "predicted"}
    assert ((pdf.score >= 0) & (pdf.score <= 1)).all()
    assert (pdf.predicted == (pdf.score > 0.5).astype(int)).all()
    auc = ev.roc_auc(out.withColumnRenamed("is_sus", "actual").withColumn("run_id", F.lit("r"))).toPandas()
    for r in auc.itertuples():
        if r.positives and r.negatives:
            assert r.auc >= 0.8


def test_feature_lists_are_compared(spark, sf001):
    found = jobs.rf_feature_list_comparison(spark, sf001, forest=dict(jobs.md.FOREST, numTrees=20)).toPandas()
    assert found.groupby("feature_list").n_features.first().to_dict() == {"full": 56, "short": 27}
    assert not found.duplicated(["feature_list", "fold"]).any() and found.fold.nunique() == 5
    assert (found.auc.dropna() >= 0.8).all() and (found.tp + found.fn == found.actual_attacks).all()


def test_fold_importances_are_shares_of_each_forest(spark, sf001):
    found = jobs.rf_fold_importances(spark, sf001, {"numTrees": 5, "maxDepth": 4, "seed": 1}).toPandas()
    assert (found.importance >= 0).all() and found.groupby("fold").feature.nunique().eq(2 * len(Z_LISTED)).all()
    assert found.groupby("fold").importance.sum().to_numpy() == pytest.approx(1.0)
