"""Similarity of disassembled contract code (opcode listings) over a whole corpus.

A listing is compared through its set of five-line shingles. Everything runs as DataFrame work:

* ``listing_shingles`` turns each listing into its line array and distinct shingle array with
  higher-order SQL functions (no Python).
* ``similar_pairs`` finds every pair above a Jaccard threshold exactly. Listings with identical
  shingle sets are first collapsed into one class (sha-256 fingerprint), so heavy copying does
  not multiply candidate work; candidates of distinct classes come from prefix filtering (each
  class indexes only its rarest shingles, enough that any pair above the threshold shares one);
  each candidate's sets of 64-bit shingle hashes are then compared with ``array_intersect``. Class pairs are expanded back
  to listing pairs at the end.
* ``minhash_pairs`` is the compact approximate route: minhash signatures computed in SQL, AND-OR
  banding for candidates, and a check on 64-bit shingle hashes.
* ``sequence_ratio`` runs the stdlib line matcher on candidate pairs only, in Arrow batches.
"""

from __future__ import annotations

import difflib
import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from chainsleuth.operators.components import linked_groups
from chainsleuth.operators.features import materialize

SHINGLE_LINES = 5
DEFAULT_THRESHOLD = 0.8


def listing_lines(listings: DataFrame) -> DataFrame:
    """(listing_id, lines): lines split at CRLF/LF, trimmed, upper-cased, empty ones dropped."""
    raw = F.split(F.col("opcodes"), "\r?\n")
    cleaned = F.transform(raw, lambda x: F.upper(F.regexp_replace(x, r"^\s+|\s+$", "")))
    return listings.select("listing_id", F.filter(cleaned, lambda x: x != F.lit("")).alias("lines"))


def hashed_lines(listings: DataFrame) -> DataFrame:
    """(listing_id, lines) like ``listing_lines``, with a 64-bit hash for each line."""
    return listing_lines(listings).select("listing_id", F.transform("lines", lambda x: F.xxhash64(x)).alias("lines"))


def listing_shingles(listings: DataFrame, width: int = SHINGLE_LINES) -> DataFrame:
    """(listing_id, n_lines, shingles): the distinct runs of ``width`` lines, joined with LF.

    Listings with fewer than ``width`` lines get an empty array.
    """
    lines = listing_lines(listings)
    n = F.size("lines")
    starts = F.sequence(F.lit(1), F.greatest(n - width + 1, F.lit(1)))
    runs = F.transform(starts, lambda i: F.array_join(F.slice("lines", i, width), "\n"))
    shingles = F.when(n >= width, F.array_distinct(runs)).otherwise(F.array().cast("array<string>"))
    return lines.select("listing_id", n.cast("bigint").alias("n_lines"), shingles.alias("shingles"))


def shingle_rows(listings: DataFrame, width: int = SHINGLE_LINES) -> DataFrame:
    """One row per (listing_id, distinct shingle), with the listing's line count."""
    # explode_outer plus a filter on the generated column: a plain explode lets the optimizer
    # infer a size filter that copies the whole line-splitting chain into the shingle lambda.
    return (
        listing_shingles(listings, width)
        .select("listing_id", F.explode_outer("shingles").alias("shingle"), "n_lines")
        .where(F.col("shingle").isNotNull())
    )


def _classes(sets: DataFrame, *kept: str) -> tuple[DataFrame, DataFrame]:
    """Collapse listings with identical shingle sets.

    Returns (members, reps): members (listing_id, rep) for every listing with shingles, and
    reps (rep, tokens, size, and the columns ``kept``) with one row per distinct set. ``tokens`` are
    64-bit hashes of the shingles: that two compared listings share one by chance has odds of about
    1 in 10^13. The fingerprint is a sha-256 of the sorted set, so equal sets share a class and
    distinct sets practically never do. Every later step reads this table, so it is written once.
    """
    # No filter may sit above the shingle projection before it is written: the optimizer would
    # push it down and recompute the shingles inside it.
    fp = F.unhex(F.sha2(F.array_join(F.sort_array("shingles"), "\u0000"), 256))
    tokens = F.array_distinct(F.transform("shingles", lambda s: F.xxhash64(s)))
    keyed = materialize(sets.select("listing_id", fp.alias("fp"), tokens.alias("tokens"), *kept)).where(F.size("tokens") > 0)
    reps = keyed.groupBy("fp").agg(F.min("listing_id").alias("rep"))
    members = materialize(keyed.select("listing_id", "fp").join(reps, "fp").select("listing_id", "rep"))
    chosen = members.where("listing_id = rep").select("rep")
    rep_sets = keyed.withColumnRenamed("listing_id", "rep").join(chosen, "rep", "left_semi")
    return members, rep_sets.select("rep", "tokens", F.size("tokens").alias("size"), *kept)


def _prefix_length(size: F.Column, threshold: float) -> F.Column:
    # Any two sets with Jaccard >= t share one of the first |x| - ceil(t|x|) + 1 tokens of each
    # under a common order; the small epsilon only ever lengthens the prefix.
    return size - F.ceil(size * F.lit(threshold) - F.lit(1e-9)) + 1


def _candidate_class_pairs(rep_sets: DataFrame, threshold: float) -> DataFrame:
    """Distinct class pairs (rep_a < rep_b) that share a prefix token and can reach the threshold.

    The first token that two sets share, at places i and j, leaves |x| - i and |y| - j others to
    share: pairs for which that is too few are dropped before their sets are compared.
    """
    tokens = rep_sets.select("rep", "size", F.explode("tokens").alias("token"))
    # Rarest tokens first, ties broken by value: one global order for every class. Tokens of one class
    # only come before all others and link nothing, so they are counted but not sorted.
    shared = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("freq")).where("freq > 1")
    own = Window.partitionBy("rep")
    place = F.col("size") - F.count(F.lit(1)).over(own) + F.row_number().over(own.orderBy("freq", "token"))
    prefix = tokens.join(shared, "token").withColumn("pos", place).where(F.col("pos") <= _prefix_length(F.col("size"), threshold))
    a, b = (prefix.select("token", *(F.col(c).alias(f"{c}_{side}") for c in ("rep", "size", "pos"))) for side in "ab")
    t = F.lit(threshold)
    most = F.least(F.col("size_a") - F.col("pos_a"), F.col("size_b") - F.col("pos_b")) + 1
    return (
        a.join(b, "token")
        .where(F.col("rep_a") < F.col("rep_b"))
        .where((F.least("size_a", "size_b") >= t * F.greatest("size_a", "size_b") - F.lit(1e-9)))
        .where(most >= t / (1 + t) * (F.col("size_a") + F.col("size_b")) - F.lit(1e-6))
        .select("rep_a", "rep_b")
        .distinct()
    )


def _verify(cands: DataFrame, rep_sets: DataFrame, threshold: float) -> DataFrame:
    sa = rep_sets.select(F.col("rep").alias("rep_a"), F.col("tokens").alias("sa"))
    sb = rep_sets.select(F.col("rep").alias("rep_b"), F.col("tokens").alias("sb"))
    shared = F.size(F.array_intersect("sa", "sb")).cast("bigint")
    return (
        cands.join(sa, "rep_a")
        .join(sb, "rep_b")
        .select("rep_a", "rep_b", shared.alias("shared"), F.size("sa").alias("na"), F.size("sb").alias("nb"))
        .withColumn("jaccard", F.col("shared") / (F.col("na") + F.col("nb") - F.col("shared")))
        .where(F.col("jaccard") >= F.lit(threshold))
    )


def _expand(class_pairs: DataFrame, members: DataFrame, rep_sizes: DataFrame, value_cols: list[str]) -> DataFrame:
    """Listing pairs from class pairs, plus the pairs inside each class (identical sets).

    ``class_pairs`` has rep_a, rep_b and ``value_cols``; pairs inside a class get shared = the
    set size and a similarity of 1. The expansion is the output itself; AQE's skew-join split
    spreads a large class over many tasks.
    """
    ma = members.select(F.col("listing_id").alias("x"), F.col("rep").alias("rep_a"))
    mb = members.select(F.col("listing_id").alias("y"), F.col("rep").alias("rep_b"))
    across = class_pairs.join(ma, "rep_a").join(mb, "rep_b").select(
        F.least("x", "y").alias("listing_a"), F.greatest("x", "y").alias("listing_b"), *value_cols
    )
    inside_vals = {
        "shared": F.col("size").cast("bigint"),
        "jaccard": F.lit(1.0),
        "est_jaccard": F.lit(1.0),
    }
    inside = (
        ma.join(mb, ma.rep_a == mb.rep_b)
        .where(F.col("x") < F.col("y"))
        .join(rep_sizes, F.col("rep_a") == F.col("rep"))
        .select(F.col("x").alias("listing_a"), F.col("y").alias("listing_b"), *[inside_vals[c].alias(c) for c in value_cols])
    )
    return across.unionByName(inside)


def similar_pairs(listings: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Every pair listing_a < listing_b with shingle-set Jaccard >= threshold, exactly.

    Columns: listing_a, listing_b, shared, jaccard.
    """
    if not 0.0 < threshold <= 1.0:
        raise ValueError("threshold must be in (0, 1]")
    members, rep_sets = _classes(listing_shingles(listings))
    cands = _candidate_class_pairs(rep_sets, threshold)
    class_pairs = _verify(cands, rep_sets, threshold).select("rep_a", "rep_b", "shared", "jaccard")
    return _expand(class_pairs, members, rep_sets.select("rep", "size"), ["shared", "jaccard"])


def families(listings: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """(listing_id, family_id): the smallest listing reachable over any number of similar pairs.

    Links run between classes of equal shingle sets, so copies cost no pairs. A listing without a
    similar one is a family of its own.
    """
    members, rep_sets = _classes(listing_shingles(listings))
    links = _verify(_candidate_class_pairs(rep_sets, threshold), rep_sets, threshold)
    grouped = linked_groups(links.select(F.col("rep_a").alias("a"), F.col("rep_b").alias("b"))).withColumnRenamed("node", "rep")
    placed = members.join(grouped, "rep", "left").select("listing_id", F.coalesce("group", "rep").alias("family"))
    return listings.select("listing_id").join(placed, "listing_id", "left").select("listing_id", F.coalesce("family", "listing_id").alias("family_id"))


def banding(threshold: float, max_bands: int = 64, miss: float = 1e-3) -> tuple[int, int]:
    """(bands, rows per band) so a pair at threshold + 0.1 is missed with probability <= ``miss``.

    Prefers long bands (fewer chance candidates); falls back to shorter ones for low thresholds.
    """
    target = min(threshold + 0.1, 1.0)
    for rows in (5, 4, 3, 2, 1):
        p = target ** rows
        bands = 1 if p >= 1.0 else math.ceil(math.log(miss) / math.log(1.0 - p))
        if bands <= max_bands:
            return max(bands, 1), rows
    return max_bands, 1


def minhash_pairs(listings: DataFrame, threshold: float = DEFAULT_THRESHOLD, seed: int = 17) -> DataFrame:
    """Approximate near-duplicate pairs from minhash signatures with AND-OR banding.

    Signature i of a listing is the minimum of xxhash64(seed, i, shingle) over its shingles.
    Pairs that agree on a whole band become candidates; est_jaccard is then the Jaccard of the
    two sets of 64-bit shingle hashes (compact, and equal to the true value unless two
    shingles collide). Identical sets share every band, so they always appear.

    Columns: listing_a, listing_b, est_jaccard.
    """
    bands, rows = banding(threshold)
    k = bands * rows
    signature = F.transform(
        F.sequence(F.lit(0), F.lit(k - 1)),
        lambda i: F.array_min(F.transform("shingles", lambda s: F.xxhash64(F.lit(seed), i, s))),
    )
    members, hashed = _classes(listing_shingles(listings).withColumn("sig", signature), "sig")
    keys = hashed.select(
        "rep",
        F.posexplode(
            F.transform(
                F.sequence(F.lit(0), F.lit(bands - 1)),
                lambda b: F.xxhash64(F.slice("sig", b * rows + 1, rows)),
            )
        ).alias("band", "key"),
    )
    ka = keys.select(F.col("rep").alias("rep_a"), "band", "key")
    kb = keys.select(F.col("rep").alias("rep_b"), "band", "key")
    cands = ka.join(kb, ["band", "key"]).where(F.col("rep_a") < F.col("rep_b")).select("rep_a", "rep_b").distinct()
    ha = hashed.select(F.col("rep").alias("rep_a"), F.col("tokens").alias("ha"))
    hb = hashed.select(F.col("rep").alias("rep_b"), F.col("tokens").alias("hb"))
    inter = F.size(F.array_intersect("ha", "hb"))
    est = inter / (F.size("ha") + F.size("hb") - inter)
    class_pairs = (
        cands.join(ha, "rep_a").join(hb, "rep_b")
        .select("rep_a", "rep_b", est.cast("double").alias("est_jaccard"))
        .where(F.col("est_jaccard") >= F.lit(threshold))
    )
    return _expand(class_pairs, members, hashed.select("rep", "size"), ["est_jaccard"])


_RATIO_SCHEMA = T.StructType([
    T.StructField("listing_a", T.LongType()),
    T.StructField("listing_b", T.LongType()),
    T.StructField("matched", T.LongType()),
    T.StructField("ratio", T.DoubleType()),
])


def matched_lines(a: list[str], b: list[str]) -> int:
    """Lines matched by the longest-common-block rule (stdlib matcher, default junk heuristic)."""
    if a == b:
        return len(a)
    return sum(block.size for block in difflib.SequenceMatcher(None, a, b).get_matching_blocks())


def sequence_ratio(listings: DataFrame, pairs: DataFrame) -> DataFrame:
    """Line-sequence match ratio 2M / (|a| + |b|) for each (listing_a, listing_b) of ``pairs``.

    Only candidate pairs reach Python; the line arrays are joined on in the JVM and shipped to
    the matcher in Arrow batches. The matcher only asks which lines are equal, so lines travel as
    64-bit hashes.
    """
    lines = hashed_lines(listings)
    la = lines.select(F.col("listing_id").alias("listing_a"), F.col("lines").alias("lines_a"))
    lb = lines.select(F.col("listing_id").alias("listing_b"), F.col("lines").alias("lines_b"))
    joined = pairs.select("listing_a", "listing_b").join(la, "listing_a").join(lb, "listing_b")
    # A closure, so it travels to the Python workers by value with no package import there.
    def ratio_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            matched, ratio = [], []
            for la, lb in zip(pdf["lines_a"], pdf["lines_b"]):
                a, b = list(la), list(lb)
                if a == b:
                    m = len(a)
                else:
                    m = sum(x.size for x in difflib.SequenceMatcher(None, a, b).get_matching_blocks())
                total = len(a) + len(b)
                matched.append(m)
                ratio.append(1.0 if total == 0 else 2.0 * m / total)
            yield pd.DataFrame({
                "listing_a": pdf["listing_a"].astype("int64"),
                "listing_b": pdf["listing_b"].astype("int64"),
                "matched": pd.Series(matched, dtype="int64"),
                "ratio": pd.Series(ratio, dtype="float64"),
            })

    return joined.select("listing_a", "listing_b", "lines_a", "lines_b").mapInPandas(ratio_batches, _RATIO_SCHEMA)
