"""Opcode-listing similarity: shingles and exact pairs against DuckDB, pairs against a brute-force
Jaccard, minhash pairs against their error bounds, sequence ratios against the stdlib matcher."""

from __future__ import annotations

import difflib
import itertools
import os
import re

import pandas as pd
import pytest

from chainsleuth.operators import similarity as sim
from chainsleuth.plans import similarity as sp
from chainsleuth.plans import similarity_sql as simq
from comparing import assert_same_rows, duck


def _lines(text: str) -> list[str]:
    return [x.strip().upper() for x in re.split(r"\r?\n", text) if x.strip() != ""]


def _sets(pdf: pd.DataFrame) -> dict[int, set[str]]:
    out: dict[int, set[str]] = {}
    for lid, text in zip(pdf.listing_id, pdf.opcodes):
        ls = _lines(text)
        sh = {"\n".join(ls[i:i + 5]) for i in range(len(ls) - 4)}
        if sh:
            out[int(lid)] = sh
    return out


def _brute_pairs(sets: dict[int, set[str]], t: float) -> dict[tuple[int, int], tuple[int, float]]:
    out = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        shared = len(sets[a] & sets[b])
        j = shared / len(sets[a] | sets[b])
        if j >= t:
            out[(a, b)] = (shared, j)
    return out


@pytest.fixture(scope="module")
def built(spark):
    # Made-up listings for the test: same code with LF and CRLF line ends and other letter case,
    # a short listing, a blank-only listing, a near copy and an unrelated one.
    base = "\n".join(f"PUSH1 0x{i:02x}\nSLOAD\nDUP{i % 16 + 1}" for i in range(40))
    near = base.replace("SLOAD", "SSTORE", 3)
    rows = [
        (1, base),
        (2, base.replace("\n", "\r\n").lower()),
        (3, "  " + base.replace("\n", "  \n  ")),
        (4, "PUSH1 0x01\nSTOP\nSTOP"),
        (5, "\n \n"),
        (6, near),
        (7, "\n".join(f"CALL{i}" for i in range(60))),
        (8, base),
    ]
    return spark.createDataFrame(rows, "listing_id bigint, opcodes string"), pd.DataFrame(rows, columns=["listing_id", "opcodes"])


def test_shingle_laws_on_built_rows(built):
    df, pdf = built
    got = sim.shingle_rows(df).toPandas()
    by_id = {k: set(g.shingle) for k, g in got.groupby("listing_id")}
    assert by_id[1] == by_id[2] == by_id[3] == by_id[8]
    assert 4 not in by_id and 5 not in by_id
    want = _sets(pdf)
    assert {k: v for k, v in by_id.items()} == want
    assert len(got) == sum(len(v) for v in want.values())
    n_lines = dict(zip(got.listing_id, got.n_lines))
    assert n_lines[1] == 120 and n_lines[7] == 60


@pytest.mark.parametrize("t", [0.8, 0.3])
def test_similar_pairs_built_rows_brute_force(built, t):
    df, pdf = built
    got = sim.similar_pairs(df, t).toPandas()
    want = _brute_pairs(_sets(pdf), t)
    assert len(got) == len(want)
    for r in got.itertuples():
        shared, j = want[(r.listing_a, r.listing_b)]
        assert r.shared == shared and abs(r.jaccard - j) < 1e-12


def test_shingles_match_sql(spark, sf001):
    assert_same_rows(sp.opcode_shingles(spark, sf001), duck(sf001, simq.OPCODE_SHINGLES_SQL))


def test_similar_pairs_match_sql(spark, sf001):
    assert_same_rows(sp.opcode_similar_pairs(spark, sf001), duck(sf001, simq.OPCODE_SIMILAR_PAIRS_SQL))


@pytest.mark.parametrize("t", [0.5, 0.3])
def test_similar_pairs_other_thresholds(spark, sf001, t):
    listings = pd.read_parquet(os.path.join(sf001, "opcode_listings.parquet"))
    want = _brute_pairs(_sets(listings), t)
    got = sp.opcode_similar_pairs(spark, sf001, t).toPandas()
    assert {(r.listing_a, r.listing_b): r.shared for r in got.itertuples()} == {k: v[0] for k, v in want.items()}


@pytest.mark.parametrize("t", [0.8, 0.5])
def test_minhash_pairs_within_bounds(spark, sf001, built, t):
    for df, pdf in [built, (None, pd.read_parquet(os.path.join(sf001, "opcode_listings.parquet")))]:
        got = (sim.minhash_pairs(df, t) if df is not None else sp.opcode_minhash_pairs(spark, sf001, t)).toPandas()
        sets = _sets(pdf)
        est = {(r.listing_a, r.listing_b): r.est_jaccard for r in got.itertuples()}
        assert len(est) == len(got)
        for (a, b), e in est.items():
            true = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
            assert true >= t - 0.1 and abs(e - true) <= 0.1
        for a, b in itertools.combinations(sorted(sets), 2):
            if sets[a] == sets[b] or len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= t + 0.1:
                assert (a, b) in est


def test_banding_meets_recall():
    for t in (0.3, 0.5, 0.8, 0.9):
        bands, rows = sim.banding(t)
        assert (1 - min(t + 0.1, 1.0) ** rows) ** bands <= 0.05


def test_sequence_ratio_matches_stdlib(spark, sf001, built):
    df, pdf = built
    pairs = spark.createDataFrame([(1, 2), (1, 6), (1, 7), (6, 7)], "listing_a bigint, listing_b bigint")
    got = sim.sequence_ratio(df, pairs).toPandas()
    text = dict(zip(pdf.listing_id, pdf.opcodes))
    for r in got.itertuples():
        a, b = _lines(text[r.listing_a]), _lines(text[r.listing_b])
        m = sum(x.size for x in difflib.SequenceMatcher(None, a, b).get_matching_blocks())
        assert r.matched == m and abs(r.ratio - 2 * m / (len(a) + len(b))) < 1e-12
    assert len(got) == 4
    full = sp.opcode_sequence_ratio(spark, sf001).toPandas()
    assert len(full) == len(sp.opcode_similar_pairs(spark, sf001).toPandas())
    assert ((full.ratio > 0) & (full.ratio <= 1)).all()


def test_families_follow_chains_of_links(spark, sf001, built):
    def components(ids, pairs):
        family = {i: i for i in ids}
        for _ in ids:
            for a, b in pairs:
                family[a] = family[b] = min(family[a], family[b])
        return family

    df, pdf = built
    # Made-up listings: each shares most lines with the next, the first and the last share few.
    chain = [(20 + i, "\n".join(f"OP{j}" for j in range(8 * i, 8 * i + 100))) for i in range(12)]
    listings = df.union(spark.createDataFrame(chain, df.schema))
    texts = pd.concat([pdf, pd.DataFrame(chain, columns=pdf.columns)])
    want = components(texts.listing_id.tolist(), _brute_pairs(_sets(texts), 0.8))
    assert want[31] == 20
    assert {r.listing_id: r.family_id for r in sim.families(listings).collect()} == want

    table = sp.opcode_families(spark, sf001).toPandas()
    files = pd.read_parquet(os.path.join(sf001, "opcode_listings.parquet"))
    want = components(files.listing_id.tolist(), _brute_pairs(_sets(files), 0.8))
    assert dict(zip(table.listing_id, table.family_id)) == want
    assert (table.family_size == table.family_id.map(table.family_id.value_counts())).all()


def test_classes_that_cannot_reach_the_threshold_are_not_compared(spark):
    # Made-up listings: 1 and 2 share only a passage that their prefixes hold, 3 is a near copy of 1.
    own = lambda name: "\n".join(f"{name}{i}" for i in range(60))
    passage = "\n".join(f"COMMON{i}" for i in range(8))
    rows = [(1, f"{own('A')}\n{passage}"), (2, f"{own('B')}\n{passage}"), (3, f"{own('A')}\n{passage}\nSTOP")]
    _, reps = sim._classes(sim.listing_shingles(spark.createDataFrame(rows, "listing_id bigint, opcodes string")))
    assert [tuple(r) for r in sim._candidate_class_pairs(reps, 0.8).collect()] == [(1, 3)]
    assert dict(reps.dtypes)["tokens"] == "array<bigint>"


def test_matched_lines_travel_as_hashes(spark):
    code = "PUSH1 0x80\nMSTORE\nPUSH1 0x80\nSTOP"
    listings = spark.createDataFrame([(1, code), (2, code.lower().replace("\n", "\r\n") + "\r\nPOP"), (3, None)], "listing_id long, opcodes string")
    lines = sim.hashed_lines(listings)
    assert lines.schema["lines"].dataType.simpleString() == "array<bigint>"
    a, b = (r.lines for r in lines.where("listing_id < 3").orderBy("listing_id").collect())
    assert a == b[:4] and a[0] == a[2] and len(set(b)) == 4
    pairs = spark.createDataFrame([(1, 2)], "listing_a long, listing_b long")
    assert [tuple(r) for r in sim.sequence_ratio(listings, pairs).collect()] == [(1, 2, 4, 8 / 9)]
