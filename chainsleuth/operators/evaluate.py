"""Evaluation of model outputs: outcomes, fold metrics, ROC, importances, error analysis tables.

Curves and ranks are computed from per-score counts (one row per distinct score), so no step
compares rows pairwise: ROC points are running sums of positives and negatives from the top score
down, and AUC is the rank form (ties count one half) from the negatives below each score.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainsleuth.functions.columns import RATIO_NAMES, Z_LISTED
from chainsleuth.operators.preprocess import label_set

# Features compared in error analysis: plain standardised columns, their z-scores and the ratios.
ANALYSIS_FEATURES = [*Z_LISTED, *[f"z_{c}" for c in Z_LISTED], *RATIO_NAMES]
# Ranges that the distinct scores of a run are cut into for running sums.
SCORE_RANGES = 256


def outcome_label(scored: DataFrame, suspects: DataFrame) -> DataFrame:
    """actual (on the suspect list) and outcome TP / FP / TN / Other of each stored prediction."""
    labels = label_set(suspects)
    j = scored.join(labels, scored["transaction_hash"] == labels["_label"], "left")
    actual = F.col("_label").isNotNull().cast("int")
    outcome = (
        F.when((F.col("predicted") == 1) & (actual == 1), "TP")
        .when((F.col("predicted") == 1) & (actual == 0), "FP")
        .when((F.col("predicted") == 0) & (actual == 0), "TN")
        .otherwise("Other")
    )
    return j.select(*scored.columns, actual.alias("actual"), outcome.alias("outcome")).drop("_label")


def outcome_counts(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy("run_id", "source_file", "outcome").agg(F.count(F.lit(1)).alias("n"))


def fold_metrics(labelled: DataFrame) -> DataFrame:
    """Confusion counts, accuracy % and F1 per (run_id, fold)."""
    p, a = F.col("predicted"), F.col("actual")
    m = labelled.groupBy("run_id", "fold").agg(
        F.count(F.lit(1)).alias("total"),
        F.count(F.when(p == a, 1)).alias("matching"),
        F.count(F.when(a == 1, 1)).alias("actual_attacks"),
        F.count(F.when(p == 1, 1)).alias("predicted_attacks"),
        F.count(F.when((p == 1) & (a == 1), 1)).alias("tp"),
        F.count(F.when((p == 1) & (a == 0), 1)).alias("fp"),
        F.count(F.when((p == 0) & (a == 1), 1)).alias("fn"),
    )
    den = 2 * F.col("tp") + F.col("fp") + F.col("fn")
    return m.withColumn("accuracy_pct", 100.0 * F.col("matching") / F.col("total")).withColumn(
        "f1", F.when(den == 0, F.lit(0.0)).otherwise(2.0 * F.col("tp") / den)
    )


def fold_metrics_mean(metrics: DataFrame) -> DataFrame:
    return metrics.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_folds"),
        F.avg("accuracy_pct").alias("mean_accuracy_pct"),
        F.avg("f1").alias("mean_f1"),
    )


def importance_mean(importances: DataFrame) -> DataFrame:
    """Mean importance over the folds where a feature appears, ranked within each run (ties share)."""
    m = importances.groupBy("run_id", "feature").agg(
        F.count(F.lit(1)).alias("n_folds"), F.avg("importance").alias("mean_importance")
    )
    w = Window.partitionBy("run_id").orderBy(F.col("mean_importance").desc())
    return m.withColumn("rank", F.rank().over(w))


def _score_counts(labelled: DataFrame, group: list[str]) -> DataFrame:
    return labelled.groupBy(*group, "score").agg(
        F.count(F.when(F.col("actual") == 1, 1)).alias("pos"),
        F.count(F.when(F.col("actual") == 0, 1)).alias("neg"),
    )


def _cumulated(counts: DataFrame, group: list[str], ranges: int = SCORE_RANGES) -> DataFrame:
    """``counts`` (from ``_score_counts``) with ``tp`` and ``fp``, the positives and negatives at or
    above each score, and ``p`` and ``n``, those of the whole group.

    Scores are cut into ranges of about as many distinct scores each. Sums run inside a range and
    start from the totals of the ranges above it, so that no task sorts a whole group.
    """
    edges = counts.groupBy(*group).agg(F.percentile_approx("score", [i / ranges for i in range(1, ranges)]).alias("_edges"))
    ranged = counts.join(edges, group).withColumn("_range", F.size(F.filter("_edges", lambda e: e <= F.col("score")))).drop("_edges")
    above = Window.partitionBy(*group).orderBy(F.col("_range").desc()).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group)
    totals = ranged.groupBy(*group, "_range").agg(F.sum("pos").alias("_pos"), F.sum("neg").alias("_neg")).select(
        *group, "_range",
        *[F.coalesce(F.sum(c).over(above), F.lit(0)).alias(f"{c}_above") for c in ("_pos", "_neg")],
        F.sum("_pos").over(whole).alias("p"), F.sum("_neg").over(whole).alias("n"),
    )
    inside = Window.partitionBy(*group, "_range").orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ranged.withColumn("_tp", F.sum("pos").over(inside)).withColumn("_fp", F.sum("neg").over(inside)).join(totals, [*group, "_range"]).select(
        *group, "score", "pos", "neg", (F.col("_tp") + F.col("_pos_above")).alias("tp"), (F.col("_fp") + F.col("_neg_above")).alias("fp"), "p", "n",
    )


def roc_curve(labelled: DataFrame) -> DataFrame:
    """One ROC point per (run_id, distinct score): counts at or above the score, and their rates."""
    c = _cumulated(_score_counts(labelled, ["run_id"]), ["run_id"])
    return c.select(
        "run_id", F.col("score").alias("threshold"), "tp", "fp",
        F.when(F.col("p") > 0, F.col("tp") / F.col("p")).alias("tpr"),
        F.when(F.col("n") > 0, F.col("fp") / F.col("n")).alias("fpr"),
    )


def roc_auc(labelled: DataFrame, group: tuple[str, ...] = ("run_id", "fold")) -> DataFrame:
    """Rank-form AUC per group: share of (positive, negative) pairs ordered right, ties one half."""
    g = list(group)
    s = _cumulated(_score_counts(labelled, g), g).groupBy(*g).agg(
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
        F.sum(F.col("pos") * (F.col("n") - F.col("fp") + 0.5 * F.col("neg"))).alias("_wins"),
    )
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0), F.col("_wins") / (F.col("positives") * F.col("negatives")))
    return s.select(*g, F.col("positives").cast("bigint"), F.col("negatives").cast("bigint"), auc.alias("auc"))


def analysis_rows(labelled: DataFrame, pre: DataFrame, run_id: str) -> DataFrame:
    """Scored rows of one run with their analysis features as flat double columns."""
    feats = pre.dropDuplicates(["source_file", "transaction_hash"]).select(
        "source_file", "transaction_hash", "block_timestamp",
        *[F.col(c).cast("double").alias(c) for c in Z_LISTED],
        *[F.col("z")[c].alias(f"z_{c}") for c in Z_LISTED],
        *[F.col("ratios")[r].alias(r) for r in RATIO_NAMES],
    )
    return labelled.where(F.col("run_id") == F.lit(run_id)).join(feats, ["source_file", "transaction_hash"])


def first_true_positive(rows: DataFrame) -> DataFrame:
    """Per source_file, the TP with the earliest block_timestamp (ties by hash), as a full row."""
    tp = rows.where(F.col("outcome") == "TP")
    order = F.struct(F.col("block_timestamp").isNull().alias("_nt"), "block_timestamp", "transaction_hash")
    first = tp.groupBy("run_id", "source_file").agg(F.min(order).alias("_o")).select(
        "run_id", "source_file", F.col("_o.transaction_hash").alias("transaction_hash")
    )
    return tp.join(first, ["run_id", "source_file", "transaction_hash"])


def _fp_distances(rows: DataFrame) -> DataFrame:
    tp = first_true_positive(rows).select("source_file", *[F.col(f).alias(f"_tp_{f}") for f in ANALYSIS_FEATURES])
    fp = rows.where(F.col("outcome") == "FP")
    return fp.join(tp, "source_file").select(
        "run_id", "source_file", F.col("transaction_hash").alias("fp_hash"),
        *[F.abs(F.col(f) - F.col(f"_tp_{f}")).alias(f) for f in ANALYSIS_FEATURES],
    )


def _long(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    entries = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias(value)) for f in ANALYSIS_FEATURES])
    return df.select(*keys, F.inline(entries))


def _ranked(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(F.col(value).asc_nulls_last(), F.col("feature").asc())
    return df.withColumn("rank", F.row_number().over(w))


def tp_fp_distance(rows: DataFrame) -> DataFrame:
    """Per file: mean |FP - first TP| of each feature over the file's FPs, ranked smallest first."""
    d = _fp_distances(rows)
    mean = d.groupBy("run_id", "source_file").agg(*[F.avg(f).alias(f) for f in ANALYSIS_FEATURES])
    return _ranked(_long(mean, ["run_id", "source_file"], "mean_abs_distance"), ["run_id", "source_file"], "mean_abs_distance")


def tp_fp_rank_per_tx(rows: DataFrame) -> DataFrame:
    """Per FP row: |FP - first TP| of each feature, ranked smallest first."""
    d = _long(_fp_distances(rows), ["run_id", "source_file", "fp_hash"], "abs_distance")
    return _ranked(d, ["run_id", "source_file", "fp_hash"], "abs_distance")


def ranked_features_topn(distances: DataFrame, n: int = 5, excluded: list[str] = ()) -> DataFrame:
    """First n features per file after removing the excluded ones, renumbered in their order."""
    kept = distances.where(~F.col("feature").isin(list(excluded))) if excluded else distances
    w = Window.partitionBy("run_id", "source_file").orderBy("rank")
    return kept.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n).select(
        "run_id", "source_file", F.col("_r").alias("rank"), "feature", "mean_abs_distance"
    )


def outcome_histogram(rows: DataFrame, feature: str, bins: int = 30) -> DataFrame:
    """Fixed-width histogram of a feature per outcome, edges from its overall min and max."""
    x = F.col(feature)
    rng = rows.agg(F.min(x).alias("lo"), F.max(x).alias("hi")).first()
    lo, hi = rng["lo"], rng["hi"]
    vals = rows.where(x.isNotNull())
    if lo is None:
        return vals.select(F.lit(None).cast("string").alias("outcome"), F.lit(0).alias("bin"),
                           F.lit(0.0).alias("bin_low"), F.lit(0.0).alias("bin_high"), F.lit(0).cast("bigint").alias("n")).limit(0)
    width = (hi - lo) / bins if hi > lo else 0.0
    if hi > lo:
        b = F.least(F.floor(F.lit(float(bins)) * (x - F.lit(lo)) / F.lit(hi - lo)).cast("int"), F.lit(bins - 1))
    else:
        b = F.lit(0)
    h = vals.groupBy("outcome", b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    return h.select(
        "outcome", "bin",
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("bin_low"),
        (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("bin_high") if hi > lo else F.lit(hi).alias("bin_high"),
        "n",
    )


def outcome_density(rows: DataFrame, feature: str, grid: int = 200) -> DataFrame:
    """Gaussian kernel density of a feature over TN rows on an even grid (Scott-style bandwidth).

    Each task sums the kernel of its own values at every grid point with NumPy and emits one
    partial sum per grid point; the partials are then added per grid point. Work is exact and
    splits over the data, and only grid-sized results leave a task.
    """
    x = F.col(feature)
    tn = rows.where((F.col("outcome") == "TN") & x.isNotNull()).select(x.cast("double").alias("x"))
    st = tn.agg(F.count("x").alias("n"), F.stddev_samp("x").alias("s"), F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    schema = "grid_index int, x double, density double"
    n, s = st["n"], st["s"]
    if n is None or n < 2 or s is None or s == 0:
        return tn.sparkSession.createDataFrame([], schema)
    h = s * n ** (-0.2)
    lo, hi = st["lo"], st["hi"]
    points = np.linspace(lo, hi, grid)

    def partial_sums(batches):
        acc = np.zeros(grid)
        for pdf in batches:
            v = pdf["x"].to_numpy()
            for start in range(0, len(v), 4096):
                chunk = v[start:start + 4096]
                acc += np.exp(-0.5 * ((points[:, None] - chunk[None, :]) / h) ** 2).sum(axis=1)
        yield pd.DataFrame({"grid_index": np.arange(grid, dtype=np.int32), "part": acc})

    parts = tn.mapInPandas(partial_sums, "grid_index int, part double")
    norm = n * h * math.sqrt(2 * math.pi)
    grid_x = F.lit(float(lo)) + F.col("grid_index") * F.lit((hi - lo) / (grid - 1) if grid > 1 else 0.0)
    return parts.groupBy("grid_index").agg(F.sum("part").alias("_s")).select(
        "grid_index", grid_x.alias("x"), (F.col("_s") / F.lit(norm)).alias("density")
    )
