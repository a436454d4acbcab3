"""Evaluation jobs over stored model outputs (scored_txs, fold_importances) and exported features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainsleuth.operators import evaluate as ev
from chainsleuth.operators import preprocess as pp
from chainsleuth.session import ensure_session_defaults
from chainsleuth.sources.exports import saved
from chainsleuth.sources.tables import Tables

DEFAULT_RUN = "rf50"
DEFAULT_FEATURE = "sender_call_contract_tx_ratio"


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_session_defaults(spark)
    t = Tables(spark, data_dir)
    return ev.outcome_label(t.scored_txs, t.suspect_list)


def _analysis(spark: SparkSession, data_dir: str, run_id: str) -> DataFrame:
    t = Tables(spark, data_dir)
    pre = pp.preprocess(t.feature_exports, t.suspect_list)
    return ev.analysis_rows(_labelled(spark, data_dir), pre, run_id)


def outcome_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """TP / FP / TN / Other of every stored prediction."""
    return _labelled(spark, data_dir).select("run_id", "fold", "source_file", "transaction_hash", "actual", "outcome")


def outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome counts per run and file."""
    return ev.outcome_counts(_labelled(spark, data_dir))


def fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, accuracy and F1 per run and fold."""
    return saved(ev.fold_metrics(_labelled(spark, data_dir)), "fold-metrics")


def fold_metrics_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean accuracy and F1 over each run's folds."""
    return ev.fold_metrics_mean(ev.fold_metrics(_labelled(spark, data_dir)))


def importance_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean feature importance over folds, ranked per run."""
    ensure_session_defaults(spark)
    return ev.importance_mean(Tables(spark, data_dir).fold_importances)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of stored scores per run."""
    return ev.roc_curve(_labelled(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC of stored scores per run and fold."""
    return ev.roc_auc(_labelled(spark, data_dir))


def first_true_positive(spark: SparkSession, data_dir: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    """Earliest true positive of each scored file of one run."""
    return ev.first_true_positive(_analysis(spark, data_dir, run_id)).select(
        "run_id", "source_file", "transaction_hash", "block_timestamp"
    )


def tp_fp_distance(spark: SparkSession, data_dir: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    """Features ranked by mean distance between false positives and the file's first true positive."""
    return ev.tp_fp_distance(_analysis(spark, data_dir, run_id))


def tp_fp_rank_per_tx(spark: SparkSession, data_dir: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    """Per false positive, features ranked by distance to the file's first true positive."""
    return ev.tp_fp_rank_per_tx(_analysis(spark, data_dir, run_id))


def ranked_features_topn(spark: SparkSession, data_dir: str, run_id: str = DEFAULT_RUN, n: int = 5, excluded: tuple[str, ...] = ()) -> DataFrame:
    """The n closest features per file after exclusions."""
    return ev.ranked_features_topn(tp_fp_distance(spark, data_dir, run_id), n, list(excluded))


def outcome_histogram(spark: SparkSession, data_dir: str, run_id: str = DEFAULT_RUN, feature: str = DEFAULT_FEATURE, bins: int = 30) -> DataFrame:
    """Histogram of one feature by outcome."""
    return ev.outcome_histogram(_analysis(spark, data_dir, run_id), feature, bins)


def outcome_density(spark: SparkSession, data_dir: str, run_id: str = DEFAULT_RUN, feature: str = DEFAULT_FEATURE, grid: int = 200) -> DataFrame:
    """Kernel density of one feature over true negatives."""
    return ev.outcome_density(_analysis(spark, data_dir, run_id), feature, grid)
