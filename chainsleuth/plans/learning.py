"""Fold, resampling and model jobs over the merged train folds of exported feature rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainsleuth.functions.columns import Z_LISTED_FEED_LAST
from chainsleuth.operators import evaluate as ev
from chainsleuth.operators import model as md
from chainsleuth.operators import preprocess as pp
from chainsleuth.operators import resample as rs
from chainsleuth.operators.features import materialize
from chainsleuth.session import ensure_session_defaults
from chainsleuth.sources.exports import saved
from chainsleuth.sources.tables import Tables

FOLDS = (1, 2, 3, 4, 5)


def _fold_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_session_defaults(spark)
    t = Tables(spark, data_dir)
    return pp.fold_rows(pp.preprocess(t.feature_exports, t.suspect_list), t.incidents)


def _frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(rs.sample_frame(_fold_rows(spark, data_dir)))


def minmax_scale_train(spark: SparkSession, data_dir: str, test_fold: int = 1) -> DataFrame:
    """The 28 plain columns of every fold row scaled to the range of the other folds' rows."""
    rows = _fold_rows(spark, data_dir).select("fold", "source_file", "transaction_hash", *[F.col(c).cast("double").alias(c) for c in Z_LISTED_FEED_LAST])
    ranges = md.minmax_ranges(rows.where(F.col("fold") != test_fold), Z_LISTED_FEED_LAST)
    return md.minmax_scaled(rows, ranges)


def holdout_split(spark: SparkSession, data_dir: str, train_share: float = 0.7) -> DataFrame:
    """Repeatable train/test flag per distinct (source_file, transaction_hash), from a hash of the pair."""
    rows = _fold_rows(spark, data_dir).select("source_file", "transaction_hash").distinct()
    bucket = F.pmod(F.xxhash64("source_file", "transaction_hash"), F.lit(10_000))
    return rows.withColumn("is_train", bucket < F.lit(int(round(train_share * 10_000))))


def knn_minority(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Three nearest other attack rows of every attack row of a fold."""
    return rs.minority_neighbours(_frame(spark, data_dir), k)


def smote_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold rows plus SMOTE rows balancing the classes of each fold."""
    return saved(rs.smote(_frame(spark, data_dir)), "smote-folds", "fold")


def adasyn_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold rows plus ADASYN rows per fold."""
    return saved(rs.adasyn(_frame(spark, data_dir)), "adasyn-folds", "fold")


def fold_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class counts of the train (oversampled other folds) and test (plain fold) sets of each round."""
    frame = _frame(spark, data_dir)
    over = rs.smote_flat(frame).groupBy("fold", "is_sus").agg(F.count(F.lit(1)).alias("n"))
    plain = frame.groupBy("fold", "is_sus").agg(F.count(F.lit(1)).alias("n"))
    rounds = spark.createDataFrame([(f,) for f in FOLDS], "test_fold int")
    train = over.join(rounds, over["fold"] != rounds["test_fold"]).groupBy("test_fold", "is_sus").agg(F.sum("n").alias("n"))
    test = plain.join(rounds, plain["fold"] == rounds["test_fold"]).select("test_fold", "is_sus", "n")
    return train.select("test_fold", F.lit("train").alias("role"), "is_sus", F.col("n").cast("bigint")).unionByName(
        test.select("test_fold", F.lit("test").alias("role"), "is_sus", F.col("n").cast("bigint"))
    )


def _oversampled(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    frame = _frame(spark, data_dir)
    return frame, materialize(rs.smote_flat(frame))


def _leave_one_fold_out(frame: DataFrame, over: DataFrame, forest: dict | None, features: list[str] = md.FEATURES) -> tuple[DataFrame, DataFrame]:
    """Scores of every held-out plain fold, and the importances of the forests behind them, both written."""
    columns, scored, importances = ["fold", "source_file", "transaction_hash", "is_sus"], [], []
    for f in FOLDS:
        train, test = over.where(F.col("fold") != f), frame.where(F.col("fold") == f)
        if train.limit(1).count() == 0 or test.limit(1).count() == 0:
            continue
        model, ranges = md.fit_forest(train, forest, features)
        scored.append(md.score(model, ranges, test, columns, features))
        importances += md.importances(model, f, features)
    weights = frame.sparkSession.createDataFrame(importances, "fold int, feature string, importance double")
    return saved(reduce(DataFrame.unionByName, scored), "fold-scores", "fold"), saved(weights, "fold-importances")


def rf_leave_one_fold_out(spark: SparkSession, data_dir: str, forest: dict | None = None) -> DataFrame:
    """Per fold: forest trained on the other oversampled folds, scores of the held-out plain fold.

    The importances and the metrics of the folds are written beside the scores.
    """
    scores, _ = _leave_one_fold_out(*_oversampled(spark, data_dir), forest)
    labelled = scores.withColumn("run_id", F.lit("leave_one_fold_out"))
    saved(ev.fold_metrics(ev.outcome_label(labelled, Tables(spark, data_dir).suspect_list)), "fold-metrics")
    return scores


def rf_fold_importances(spark: SparkSession, data_dir: str, forest: dict | None = None) -> DataFrame:
    """Feature importances of each leave-one-fold-out forest."""
    return _leave_one_fold_out(*_oversampled(spark, data_dir), forest)[1]


def rf_feature_list_comparison(spark: SparkSession, data_dir: str, lists: dict[str, list[str]] | None = None, forest: dict | None = None) -> DataFrame:
    """How well leave-one-fold-out forests find attacks with each named list of features.

    A list may hold plain columns, their z_ columns and ratios. Scores and importances are written for
    each list, the table of results once.
    """
    lists = lists or {"full": md.FEATURES, "short": md.SHORT_LIST}
    frame, over = map(md.with_ratios, _oversampled(spark, data_dir))
    runs = [_leave_one_fold_out(frame, over, forest, features)[0].withColumn("run_id", F.lit(name)) for name, features in lists.items()]
    labelled = reduce(DataFrame.unionByName, runs).withColumnRenamed("is_sus", "actual")
    sizes = F.create_map(*(F.lit(x) for name, features in lists.items() for x in (name, len(features))))
    metrics = ev.fold_metrics(labelled).join(ev.roc_auc(labelled).select("run_id", "fold", "auc"), ["run_id", "fold"])
    rest = [c for c in metrics.columns if c not in ("run_id", "fold")]
    return saved(metrics.select(F.col("run_id").alias("feature_list"), "fold", sizes[F.col("run_id")].alias("n_features"), *rest), "feature-list-metrics")


def rf_holdout_scores(spark: SparkSession, data_dir: str, forest: dict | None = None) -> DataFrame:
    """Forest trained on the repeatable 70% of fold rows (no oversampling), probabilities of the rest."""
    frame = _frame(spark, data_dir)
    split = holdout_split(spark, data_dir)
    rows = materialize(frame.join(split, ["source_file", "transaction_hash"]))
    return md.attack_probabilities(rows.where("is_train"), rows.where("NOT is_train"), ["source_file", "transaction_hash", "is_sus"], forest)


def rf_score_test_sets(spark: SparkSession, data_dir: str, forest: dict | None = None) -> DataFrame:
    """Forest trained on all oversampled folds, scores of the attacked, normal and after-attack files."""
    ensure_session_defaults(spark)
    t = Tables(spark, data_dir)
    _, over = _oversampled(spark, data_dir)
    model, ranges = md.fit_forest(over, forest)
    pre = pp.preprocess(t.feature_exports, t.suspect_list)
    file_set = pp.file_parts(F.col("source_file"))["file_set"]
    kept = pre.where(file_set.isin("test_attack", "test_normal")).unionByName(pp.anti_join_attacks(pre))
    test = rs.sample_frame(kept.withColumn("fold", F.lit(0)))
    s = md.score(model, ranges, test, ["source_file", "transaction_hash", "is_sus"])
    return saved(s.select("source_file", "transaction_hash", "is_sus", "score", "predicted"), "test-scores", "source_file", one_file=True)
