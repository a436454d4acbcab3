"""Preprocessing of exported feature rows: typing, labels, imputation, per-file z-scores, ratios.

Per-file statistics are one grouped aggregation over all standardised columns at once (partial
aggregation map-side); the small per-file result is joined back on source_file, never a window
over a whole file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsleuth.functions.columns import (
    NEW_RATIO_NAMES,
    RATIO_NAMES,
    RAW_FEATURE_COLUMNS,
    Z_LISTED,
    file_name,
    ratio_columns,
    utc_text_timestamp,
    victim_from_file_name,
)

# Integer columns narrowed to int in typed feature rows.
INT_COLUMNS = ["rn", "contract_interact", "contract_lifetime_days", "sender_lifetime_days", "depth"]

# Columns of a preprocessed row before the z / ratios maps (the two per-tx ratios live in ratios).
PREPROCESSED_RAW = [c for c in RAW_FEATURE_COLUMNS if c not in ("contract_block_per_tx", "sender_block_per_tx")]


def file_parts(source_file) -> dict:
    """batch, file_set and victim_name of a 'batch/set/name.csv' path column."""
    parts = F.split(source_file, "/")
    return {
        "batch": F.element_at(parts, 1),
        "file_set": F.element_at(parts, -2),
        "victim_name": victim_from_file_name(file_name(source_file)),
    }


def typed_exports(exports: DataFrame) -> DataFrame:
    """Export rows with text timestamps parsed (UTC) and small integers narrowed; repeats kept."""
    cols = []
    for c in RAW_FEATURE_COLUMNS:
        if c == "block_timestamp":
            cols.append(utc_text_timestamp(F.col(c)).alias(c))
        elif c in INT_COLUMNS:
            cols.append(F.col(c).cast("int").alias(c))
        else:
            cols.append(F.col(c))
    return exports.select("source_file", *cols)


def load_feature_exports(exports: DataFrame) -> DataFrame:
    """Typed export rows with each file's set and victim name."""
    p = file_parts(F.col("source_file"))
    typed = typed_exports(exports)
    return typed.select("source_file", p["file_set"].alias("file_set"), p["victim_name"].alias("victim_name"), *RAW_FEATURE_COLUMNS)


def source_names(exports: DataFrame) -> DataFrame:
    """One row per distinct source_file: batch, file_set, victim_name."""
    files = exports.select("source_file").distinct()
    p = file_parts(F.col("source_file"))
    return files.select("source_file", p["batch"].alias("batch"), p["file_set"].alias("file_set"), p["victim_name"].alias("victim_name"))


def source_filter(exports: DataFrame, file_sets: list[str], text: str) -> DataFrame:
    """Rows of the listed file sets whose file name contains ``text`` (case-sensitive)."""
    p = file_parts(F.col("source_file"))
    return exports.where(p["file_set"].isin(list(file_sets)) & file_name(F.col("source_file")).contains(F.lit(text)))


def clean_suspect_list(suspects: DataFrame) -> DataFrame:
    """Distinct trimmed, non-blank suspect hashes with how often each was listed."""
    v = F.regexp_replace("sus_tx", r"^\s+|\s+\z", "")
    return suspects.where(F.col("sus_tx").isNotNull() & (v != "")).groupBy(v.alias("sus_tx")).agg(
        F.count(F.lit(1)).alias("n_listed")
    )


def label_set(suspects: DataFrame) -> DataFrame:
    """Distinct non-null listed hashes, compared exactly as given; one row per hash so joins never multiply."""
    return suspects.where(F.col("sus_tx").isNotNull()).select(F.col("sus_tx").alias("_label")).distinct()


def with_labels(rows: DataFrame, suspects: DataFrame, hash_col: str = "transaction_hash", out: str = "is_sus") -> DataFrame:
    """is_sus = 1 when the hash is on the list, else 0; one output row per input row."""
    labels = label_set(suspects)
    return rows.join(labels, rows[hash_col] == labels["_label"], "left").withColumn(
        out, F.col("_label").isNotNull().cast("int")
    ).drop("_label")


def impute_tree_shape(rows: DataFrame) -> DataFrame:
    """max_breadth + 1 (a breadth of 0 means one child), 0 when missing; missing depth is 0."""
    return rows.withColumn("max_breadth", F.coalesce(F.col("max_breadth") + 1, F.lit(0)).cast("bigint")).withColumn(
        "depth", F.coalesce(F.col("depth"), F.lit(0))
    )


def zscore_stats_wide(rows: DataFrame) -> DataFrame:
    """Per source_file: n, mean and population std of each z-listed column (value as double)."""
    aggs = []
    for c in Z_LISTED:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__n"), F.avg(x).alias(f"{c}__mean"), F.stddev_pop(x).alias(f"{c}__std")]
    return rows.groupBy("source_file").agg(*aggs)


def zscore_stats(rows: DataFrame) -> DataFrame:
    """Long form of the per-file statistics: source_file, feature, n, mean, std_pop."""
    wide = zscore_stats_wide(rows)
    entries = F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"{c}__n").alias("n"), F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__std").alias("std_pop"))
        for c in Z_LISTED
    ])
    return wide.select("source_file", F.inline(entries))


def _z(c: str):
    z = F.try_divide(F.col(c).cast("double") - F.col(f"{c}__mean"), F.col(f"{c}__std"))
    return F.coalesce(F.when(F.col(f"{c}__std") != 0, z), F.lit(0.0))


def with_zscores(rows: DataFrame) -> DataFrame:
    """Adds z_<c> for every z-listed c, standardised within its source_file (0 when undefined)."""
    stats = zscore_stats_wide(rows)
    j = rows.join(stats, "source_file", "left")
    return j.select(*rows.columns, *[_z(c).alias(f"z_{c}") for c in Z_LISTED])


def with_ratios(rows: DataFrame) -> DataFrame:
    """Adds the 13 ratio features as columns (replacing the two per-tx ratios of a raw row)."""
    keep = [c for c in rows.columns if c not in RATIO_NAMES]
    return rows.select(*keep, *ratio_columns())


def preprocess(exports: DataFrame, suspects: DataFrame) -> DataFrame:
    """Every export row imputed, standardised per file, with ratio features and is_sus."""
    typed = impute_tree_shape(typed_exports(exports)).withColumn("value", F.col("value").cast("double"))
    zs = with_zscores(typed)
    ratios = F.create_map(*[x for r in RATIO_NAMES for x in (F.lit(r), F.col(f"_r_{r}"))])
    z = F.create_map(*[x for c in Z_LISTED for x in (F.lit(c), F.col(f"z_{c}"))])
    with_r = zs.select("*", *[col.alias(f"_r_{name}") for col, name in zip(ratio_columns(), RATIO_NAMES)])
    labelled = with_labels(with_r, suspects)
    return labelled.select("source_file", *PREPROCESSED_RAW, z.alias("z"), ratios.alias("ratios"), "is_sus")


def preprocessed_flat(pre: DataFrame) -> DataFrame:
    """A preprocessed row as flat columns: the 37 raw columns in export order, z_<c>, new ratios, is_sus."""
    raw = []
    for c in RAW_FEATURE_COLUMNS:
        raw.append(F.col("ratios")[c].alias(c) if c in ("contract_block_per_tx", "sender_block_per_tx") else F.col(c))
    return pre.select(
        "source_file", *raw,
        *[F.col("z")[c].alias(f"z_{c}") for c in Z_LISTED],
        *[F.col("ratios")[r].alias(r) for r in NEW_RATIO_NAMES],
        "is_sus",
    )


def from_flat(flat: DataFrame) -> DataFrame:
    """Inverse of ``preprocessed_flat``: rebuild the z and ratios maps."""
    ratios = F.create_map(*[x for r in RATIO_NAMES for x in (F.lit(r), F.col(r))])
    z = F.create_map(*[x for c in Z_LISTED for x in (F.lit(c), F.col(f"z_{c}"))])
    return flat.select("source_file", *PREPROCESSED_RAW, z.alias("z"), ratios.alias("ratios"), "is_sus")


def null_profile(exports: DataFrame) -> DataFrame:
    """Per (source_file, column): null count of each of the 37 columns that has nulls in that file."""
    aggs = [F.count(F.lit(1)).alias("rows")] + [F.count(F.when(F.col(c).isNull(), 1)).alias(f"n__{c}") for c in RAW_FEATURE_COLUMNS]
    wide = exports.groupBy("source_file").agg(*aggs)
    entries = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"n__{c}").alias("nulls")) for c in RAW_FEATURE_COLUMNS])
    return wide.select("source_file", "rows", F.inline(entries)).where(F.col("nulls") > 0).select("source_file", "column", "nulls", "rows")


def class_balance(exports: DataFrame, suspects: DataFrame) -> DataFrame:
    """Rows per (source_file, is_sus)."""
    return with_labels(exports.select("source_file", "transaction_hash"), suspects).groupBy("source_file", "is_sus").agg(
        F.count(F.lit(1)).alias("n")
    )


def anti_join_attacks(exports: DataFrame) -> DataFrame:
    """After-attack rows without the victim's attack transactions of the same export batch.

    The victim is the file name without 'realtime_' or 'after_attack_'; one whose name begins with 'test_' keeps it.
    """
    p = file_parts(F.col("source_file"))
    victim = victim_from_file_name(file_name(F.col("source_file")), ("realtime_", "after_attack_"))
    keyed = exports.withColumn("_batch", p["batch"]).withColumn("_set", p["file_set"]).withColumn("_victim", victim)
    attacks = keyed.where(F.col("_set") == "test_attack").select("_batch", "_victim", "transaction_hash").distinct()
    after = keyed.where(F.col("_set") == "test_after_attack")
    return after.join(attacks, ["_batch", "_victim", "transaction_hash"], "left_anti").select(*exports.columns)


def fold_rows(pre: DataFrame, incidents: DataFrame) -> DataFrame:
    """Preprocessed train rows with the fold of their victim; victims without a fold are left out."""
    p = file_parts(F.col("source_file"))
    train = pre.where(p["file_set"] == "train").withColumn(
        "_victim", F.regexp_replace(F.regexp_replace(file_name(F.col("source_file")), r"\.csv$", ""), "^realtime_", "")
    )
    folds = incidents.where(F.col("fold").isNotNull()).select(F.col("victim_name").alias("_victim"), "fold")
    return train.join(folds, "_victim").select("fold", *pre.columns)


def scored_feature_lookup(scored: DataFrame, exports: DataFrame, columns: list[str]) -> DataFrame:
    """Each stored score with the chosen feature columns of its export row(s)."""
    feats = exports.select("source_file", "transaction_hash", *columns)
    return scored.join(feats, ["source_file", "transaction_hash"], "left").select(*scored.columns, *columns)
