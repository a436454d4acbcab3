"""Preprocessing jobs against their SQL formulation, plus laws of the map-valued outputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from chainsleuth.functions.columns import RATIO_NAMES, Z_LISTED
from chainsleuth.operators import preprocess as pp
from chainsleuth.plans import preprocessing as jobs
from chainsleuth.plans import preprocessing_sql as q
from chainsleuth.sources import exports
from chainsleuth.sources.tables import Tables
from comparing import assert_same_rows, duck

CASES = [
    ("load_feature_exports", q.LOAD_FEATURE_EXPORTS_SQL),
    ("source_name_normalise", q.SOURCE_NAME_NORMALISE_SQL),
    ("source_filter", q.SOURCE_FILTER_SQL),
    ("clean_suspect_list", q.CLEAN_SUSPECT_LIST_SQL),
    ("label_membership", q.LABEL_MEMBERSHIP_SQL),
    ("class_balance", q.CLASS_BALANCE_SQL),
    ("null_profile", q.NULL_PROFILE_SQL),
    ("impute_tree_shape", q.IMPUTE_TREE_SHAPE_SQL),
    ("zscore_stats", q.ZSCORE_STATS_SQL),
    ("zscore_per_file", q.ZSCORE_PER_FILE_SQL),
    ("ratio_features", q.RATIO_FEATURES_SQL),
    ("anti_join_attacks", q.ANTI_JOIN_ATTACKS_SQL),
    ("scored_feature_lookup", q.SCORED_FEATURE_LOOKUP_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, sf001), duck(sf001, sql))


def _flat_z_and_ratios(pre):
    return pre.select(
        "source_file", "transaction_hash", "is_sus",
        *[F.col("z")[c].alias(f"z_{c}") for c in Z_LISTED],
        *[F.col("ratios")[r].alias(r) for r in RATIO_NAMES],
    )


def test_preprocess_maps_match_parts(spark, sf001):
    pre = jobs.preprocess_features(spark, sf001)
    flat = _flat_z_and_ratios(pre)
    zcols = [f"z_{c}" for c in Z_LISTED]
    assert_same_rows(flat, duck(sf001, q.ZSCORE_PER_FILE_SQL), ["source_file", "transaction_hash", *zcols])
    assert_same_rows(flat, duck(sf001, q.RATIO_FEATURES_SQL), ["source_file", "transaction_hash", *RATIO_NAMES])
    assert_same_rows(flat, duck(sf001, q.LABEL_MEMBERSHIP_SQL), ["source_file", "transaction_hash", "is_sus"])
    assert pre.count() == duck(sf001, "SELECT count(*) AS n FROM feature_exports").n[0]
    imputed = pre.where("depth IS NULL OR max_breadth IS NULL").count()
    assert imputed == 0


def test_zscore_law(spark, sf001):
    """Within a file every non-constant z column has mean 0 and population deviation 1."""
    z = jobs.zscore_per_file(spark, sf001)
    aggs = []
    for c in Z_LISTED[:6]:
        aggs += [F.avg(f"z_{c}").alias(f"m_{c}"), F.stddev_pop(f"z_{c}").alias(f"s_{c}")]
    for r in z.groupBy("source_file").agg(*aggs).collect():
        for c in Z_LISTED[:6]:
            assert abs(r[f"m_{c}"]) < 1e-9
            assert abs(r[f"s_{c}"] - 1) < 1e-9 or abs(r[f"s_{c}"]) < 1e-12


def test_csv_roundtrip_equals_preprocessed(spark, sf001, tmp_path):
    back = jobs.csv_roundtrip(spark, sf001, str(tmp_path / "csv"))
    pre = jobs.preprocess_features(spark, sf001)
    cols = [c for c in pre.columns if c not in ("z", "ratios")]
    assert_same_rows(pp.preprocessed_flat(back), pp.preprocessed_flat(pre).toPandas(), None)
    assert back.columns == pre.columns
    assert sorted(map(tuple, back.select(cols).collect()), key=str) == sorted(map(tuple, pre.select(cols).collect()), key=str)


def test_csv_files_keep_odd_text(spark, sf0001, tmp_path):
    """Outer spaces, empty text, quotes and backslashes made up for the test come back as they were."""
    row = pp.preprocessed_flat(jobs.preprocess_features(spark, sf0001)).limit(1)
    odd = ["", " outer ", 'a "quoted" one', "back\\", "a,b", None]
    rows = row.drop("from_address").crossJoin(spark.createDataFrame([(x,) for x in odd], "from_address string")).select(*row.columns)
    exports.write_per_value(rows, str(tmp_path / "csv"), "source_file", fmt="csv")
    back = exports.read_preprocessed_csv(spark, str(tmp_path / "csv"))
    assert sorted((r.from_address for r in back.collect()), key=str) == sorted(odd, key=str)


def test_after_attack_rows_of_a_victim_named_test(spark, sf0001):
    """Made-up files: 'test_x' is another victim than 'x'."""
    row = Tables(spark, sf0001).feature_exports.limit(1).drop("source_file")
    files = ["b/test_attack/test_x.csv", "b/test_after_attack/after_attack_x.csv", "b/test_after_attack/after_attack_test_x.csv"]
    rows = row.crossJoin(spark.createDataFrame([(f,) for f in files], "source_file string"))
    assert [r.source_file for r in pp.anti_join_attacks(rows).collect()] == [files[1]]


def test_fold_merge_rows(spark, sf001):
    folds = jobs.fold_merge(spark, sf001)
    got = {(r["fold"], r["n"]) for r in folds.groupBy("fold").agg(F.count(F.lit(1)).alias("n")).collect()}
    want = duck(sf001, """
        SELECT i.fold, count(*) AS n FROM feature_exports f
        JOIN incidents i ON i.victim_name = regexp_replace(regexp_replace(regexp_extract(f.source_file, '[^/]+$'), '\\.csv$', ''), '^realtime_', '')
        WHERE string_split(f.source_file, '/')[-2] = 'train' AND i.fold IS NOT NULL GROUP BY i.fold""")
    assert got == {(int(a), int(b)) for a, b in zip(want.fold, want.n)}


def test_labels_with_odd_list(spark):
    """Blank and repeated list entries never multiply rows; matching is exact (made-up hashes)."""
    rows = spark.createDataFrame([("f", "0xaa"), ("f", "0xbb"), ("f", "0xaa"), ("g", None)], "source_file string, transaction_hash string")
    sus = spark.createDataFrame([("0xaa",), ("0xaa",), (None,), (" 0xbb",)], "sus_tx string")
    got = sorted(map(tuple, pp.with_labels(rows, sus).collect()), key=str)
    assert got == sorted([("f", "0xaa", 1), ("f", "0xbb", 0), ("f", "0xaa", 1), ("g", None, 0)], key=str)
    clean = {tuple(r) for r in pp.clean_suspect_list(sus).collect()}
    assert clean == {("0xaa", 2), ("0xbb", 1)}


def test_feature_files_are_read_by_column_name(spark, tmp_path):
    # Made-up files: other orders of columns, a missing and an unknown one, and text that needs quotes.
    (tmp_path / "b 1" / "train").mkdir(parents=True)
    (tmp_path / "b 1" / "train" / "realtime_x+y.csv").write_text('depth,transaction_hash,from_address,other\n3," a, ""b""\r\n\u00e9 ","",z\n,h2,,z\n,h2,,z\n')
    (tmp_path / "b 1" / "train" / "z.csv").write_text("transaction_hash,value,block_timestamp,depth\nh3,12345678901234567890123,2023-04-01 12:00:00.000001 UTC,4\n")
    rows = jobs.ingest_feature_csv_folder(spark, str(tmp_path)).orderBy("transaction_hash").collect()
    assert [(r.source_file, r.victim_name, r.transaction_hash, r.from_address, r.depth) for r in rows] == [
        ("b 1/train/realtime_x+y.csv", "x+y", ' a, "b"\r\n\u00e9 ', "", 3), *[("b 1/train/realtime_x+y.csv", "x+y", "h2", None, None)] * 2, ("b 1/train/z.csv", "z", "h3", None, 4)]
    assert int(rows[3].value) == 12345678901234567890123 and rows[3].block_timestamp.microsecond == 1 and rows[3].gas is None
