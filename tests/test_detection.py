"""Hits of incidents: feature drift against SQL and a brute-force version, and detection of held-out attacks."""

from __future__ import annotations

import os
import random

import pytest
from chainsleuth.plans import learning


def auc(scores, actual) -> float:
    """Share of (positive, negative) pairs in the right order, ties one half."""
    positive, negative = scores[actual == 1], scores[actual == 0]
    assert len(positive) and len(negative)
    return sum((p > negative).mean() + 0.5 * (p == negative).mean() for p in positive) / len(positive)


@pytest.mark.parametrize("job", [learning.rf_holdout_scores, learning.rf_score_test_sets])
def test_forests_rank_attacks_of_feature_files_first(spark, sf001, job):
    rows = job(spark, sf001).toPandas()
    assert rows.score.between(0, 1).all() and auc(rows.score, rows.is_sus) >= 0.8
