"""Jobs over exported feature files, the suspect list and stored model outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainsleuth.functions.columns import Z_LISTED_FEED_LAST
from chainsleuth.operators import preprocess as pp
from chainsleuth.session import ensure_session_defaults, fresh_path
from chainsleuth.sources import exports as ex
from chainsleuth.sources.tables import Tables


def _tables(spark: SparkSession, data_dir: str) -> Tables:
    ensure_session_defaults(spark)
    return Tables(spark, data_dir)


def load_feature_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported feature rows, typed, with file set and victim name."""
    return pp.load_feature_exports(_tables(spark, data_dir).feature_exports)


def ingest_feature_csv_folder(spark: SparkSession, path: str) -> DataFrame:
    """Feature rows of a folder of CSV files, whose columns and their order may differ, typed as by ``load_feature_exports``."""
    ensure_session_defaults(spark)
    return pp.load_feature_exports(ex.read_feature_csv_folder(spark, path))


def source_name_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch, file set and victim name of every exported file."""
    return pp.source_names(_tables(spark, data_dir).feature_exports)


def source_filter(spark: SparkSession, data_dir: str, file_sets: tuple[str, ...] = ("test_attack", "test_after_attack"), text: str = "a") -> DataFrame:
    """Export rows of the chosen file sets whose file name contains the text."""
    return pp.source_filter(_tables(spark, data_dir).feature_exports, list(file_sets), text)


def clean_suspect_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trimmed suspect hashes with their listing count."""
    return pp.clean_suspect_list(_tables(spark, data_dir).suspect_list)


def label_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """is_sus of every export row."""
    t = _tables(spark, data_dir)
    return pp.with_labels(t.feature_exports.select("source_file", "transaction_hash"), t.suspect_list)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attack and normal rows per exported file."""
    t = _tables(spark, data_dir)
    return pp.class_balance(t.feature_exports, t.suspect_list)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns with missing values per exported file."""
    return pp.null_profile(_tables(spark, data_dir).feature_exports)


def impute_tree_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled call-tree shape values of every export row."""
    rows = _tables(spark, data_dir).feature_exports.select("source_file", "transaction_hash", "max_breadth", "depth")
    return pp.impute_tree_shape(rows).withColumn("depth", F.col("depth").cast("bigint"))


def zscore_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population standard deviation of each standardised feature per file."""
    return pp.zscore_stats(pp.impute_tree_shape(_tables(spark, data_dir).feature_exports))


def zscore_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """z-scores of every standardised feature within its file."""
    rows = pp.impute_tree_shape(_tables(spark, data_dir).feature_exports)
    z = pp.with_zscores(rows)
    return z.select("source_file", "transaction_hash", *[f"z_{c}" for c in Z_LISTED_FEED_LAST])


def ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 13 ratio features of every export row."""
    rows = _tables(spark, data_dir).feature_exports
    return rows.select("source_file", "transaction_hash", *pp.ratio_columns())


def preprocess_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imputed, standardised, ratio-augmented and labelled export rows, written per source file.

    The columns with missing values are written beside them.
    """
    t = _tables(spark, data_dir)
    ex.saved(pp.null_profile(t.feature_exports), "null-profile")
    return ex.saved(pp.preprocess(t.feature_exports, t.suspect_list), "preprocessed", "source_file", one_file=True)


def fold_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocessed train rows merged into the five folds by victim, one table per fold.

    The columns with missing values are written beside them.
    """
    t = _tables(spark, data_dir)
    ex.saved(pp.null_profile(t.feature_exports), "null-profile")
    return ex.saved(pp.fold_rows(pp.preprocess(t.feature_exports, t.suspect_list), t.incidents), "folds", "fold")


def anti_join_attacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """After-attack rows that are not attack transactions of the same victim and batch."""
    return ex.saved(pp.anti_join_attacks(_tables(spark, data_dir).feature_exports), "after-attack", "source_file", one_file=True)


def scored_feature_lookup(spark: SparkSession, data_dir: str, columns: tuple[str, ...] = ("trace_amt", "depth", "sender_tx_count")) -> DataFrame:
    """Stored model scores with chosen feature columns of their export rows."""
    t = _tables(spark, data_dir)
    return pp.scored_feature_lookup(t.scored_txs, t.feature_exports, list(columns))


def csv_roundtrip(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Preprocessed rows written as one header CSV per source file and read back.

    The files go to ``path`` or to a fresh folder under the session's shared checkpoint folder.
    """
    t = _tables(spark, data_dir)
    pre = pp.preprocess(t.feature_exports, t.suspect_list)
    out = path or fresh_path(spark, "preprocessed-csv")
    ex.write_per_value(pp.preprocessed_flat(pre), out, "source_file", fmt="csv")
    return pp.from_flat(ex.read_preprocessed_csv(spark, out))
