"""Quality scores, the audit of filter orders and vector codes, against plain versions on made-up rows."""

import random
import re
from hashlib import sha256
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from chainsleuth.llm import codebooks, filter_audit, quality, queries


@pytest.fixture
def tables(spark, tmp_path):
    """Writes tables into a data folder."""

    def make(**frames):
        for name, frame in frames.items():
            frame.write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return make


def plain_audit(docs, labels):
    """Counts by trying every order on every document."""
    failing, seen = {}, set()
    for doc_id, text, source in sorted(docs):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = [len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), bool(re.search("[#$%&*|]", text)), text in seen]
        seen.add(text)
        failing.setdefault(source or "", []).append(({f for f, t in zip("ABCDE", tests) if t}, *labels.get(doc_id, (None, None))))
    for part, own in failing.items():
        rows, removed_by = [], dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, letter in enumerate(order, 1):
                gone, left = [d for d in left if letter in d[0]], [d for d in left if letter not in d[0]]
                removed_by[letter] += len(gone)
                fails = sum(letter in d[0] for d in own)
                rows.append((order, step, len(left), len(gone), fails - len(gone), sum(d[0] == {letter} for d in own), sum(d[1] == 1 for d in gone), sum(d[2] == 1 for d in gone)))
        for order, step, *counts in rows:
            yield (part, order, step, *counts, removed_by[order[step - 1]])


def test_filter_audit_equals_trying_every_order(spark, documents, odd_texts):
    draw = random.Random(2)
    texts = [" ".join(draw.choice(["alpha", "Beta", "GAMMA", "x|y", str(draw.random())]) for _ in range(draw.randint(1, 120))) for _ in range(60)]
    texts = [(t, draw.choice(["web", "", None, "books"])) for t in odd_texts + texts + texts[:20] + odd_texts[:4]]
    labels = {i: (draw.choice([0, 1, None]), draw.choice([0, 1])) for i in range(0, len(texts), 2)}
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()] * 2 + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    found = filter_audit.audit(documents(texts), marks)
    assert found.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert sorted(map(tuple, found.collect())) == sorted(plain_audit([(i, *t) for i, t in enumerate(texts)], labels))
    assert filter_audit.audit(documents(["x"]).limit(0), marks).count() == 0


def plain_codes(rows, entries=256, rounds=4):
    """Codes by comparing every part with every entry."""
    kept = sorted((i, [int(np.floor(1024 * np.float64(np.float32(x)))) for x in v]) for i, v in rows if v is not None and all(x is not None and np.isfinite(x) for x in v))
    parts = np.array([v for _, v in kept]).reshape(len(kept), 4, -1)
    books = parts[:entries].copy()
    for turn in range(rounds + 1):
        distances = ((parts[:, None] - books[None]) ** 2).sum(axis=3)
        codes = distances.argmin(axis=1)
        if turn < rounds:
            for part in range(4):
                for entry in set(codes[:, part].tolist()):
                    own = parts[codes[:, part] == entry, part]
                    books[entry, part] = own.sum(axis=0) // len(own)
    joined = ",".join(str(x) for part in range(4) for x in books[:, part].ravel().tolist())
    return {i: ("".join(f"{c:02x}" for c in code), int(d.min(axis=0).sum())) for (i, _), code, d in zip(kept, codes, distances)}, sha256(joined.encode()).hexdigest()


@pytest.mark.parametrize("n", [40, 900])
def test_vector_codes_equal_full_comparison(spark, tables, n):
    rng = np.random.default_rng(n)
    vectors = (rng.normal(size=(n, 16)) * rng.choice([0.01, 1, 30], (n, 1))).round(1).tolist()
    vectors[5], vectors[6], vectors[7] = vectors[4], None, [None, *vectors[7][1:]]
    vectors[8], vectors[9] = [float("nan"), *vectors[8][1:]], [float("-inf"), *vectors[9][1:]]
    rows = [(i * 3, v, i % 5 if i % 7 else None, "x") for i, v in enumerate(vectors)]
    data = tables(embeddings=spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, codes string").repartition(3))
    found = queries.vector_codes(spark, data).collect()
    want, digest = plain_codes([(i, v) for i, v, *_ in rows])
    assert {r.vec_id: (r.code, r.error) for r in found} == want and {r.codebooks_sha256 for r in found} == {digest}
    labels = {i: label for i, _, label, _ in rows}
    for r in found:
        assert r.label_error == sum(e for i, (_, e) in want.items() if labels[i] == labels[r.vec_id])


def test_vector_codes_of_odd_tables(spark):
    empty = spark.createDataFrame([(1, None, 1)], "vec_id long, embedding array<float>, label int")
    codes, books = codebooks.compress(empty)
    assert codes.count() == 0 and books == []
    uneven = spark.createDataFrame([(1, [1.0, 2.0, 3.0], 1), (2, [1.0], None), (3, [3e38] * 5, 1)], "vec_id long, embedding array<float>, label int")
    assert [r.error for r in codebooks.compress(uneven)[0].collect()] == [0, 0, 0]


def made_up_text(draw, good):
    words = ["".join(draw.choice("aeioustrn") for _ in range(draw.randint(2, 9))) for _ in range(draw.randint(20, 200))]
    return " ".join(words) + "." if good else " ".join(w + draw.choice(["###", "%%%", ""]) for w in words)


def test_quality_tells_held_out_texts_apart(spark, documents, odd_texts):
    draw = random.Random(4)
    good = [draw.random() < 0.8 for _ in range(600)]
    docs = documents([made_up_text(draw, g) for g in good] + odd_texts)
    labels = spark.createDataFrame([(i, int(g)) for i, g in enumerate(good) if i % 3] + [(None, 1), (5, None)], "doc_id long, quality int")
    model = quality.fit(docs, labels, ("n_chars",))
    scores = {r.doc_id: r.score for r in quality.scored(docs, model, ("n_chars",)).collect()}
    assert len(scores) == 600 + len(odd_texts) and all(0 <= s <= 1 for s in scores.values())
    held_out = [i for i in range(600) if i % 3 == 0]
    assert np.mean([(scores[i] >= 0.5) == good[i] for i in held_out]) > 0.95


def test_pairwise_sum_equals_the_sum_over_all_pairs():
    rng, texts = np.random.default_rng(0), [b"one two two", b"", b"three ONE #1\n"]
    found = quality.features(texts, np.array([[1.0], [np.nan], [3.0]]))
    size = quality.BUCKETS + found.dense.shape[1]
    model = quality.QualityModel(np.zeros(found.dense.shape[1]), np.ones(found.dense.shape[1]), rng.normal(size=size + 1), rng.normal(size=(size, quality.FACTORS)))
    for i, score in enumerate(model.scores(found)):
        own = slice(found.first[i], found.first[i + 1])
        x = {int(b): v for b, v in zip(found.buckets[own], found.values[own])} | {quality.BUCKETS + j: v for j, v in enumerate(model.dense(found)[i])}
        total = model.weights[-1] + sum(model.weights[j] * v for j, v in x.items())
        total += sum(model.vectors[a] @ model.vectors[b] * x[a] * x[b] for a in x for b in x if a < b)
        assert score == pytest.approx(1 / (1 + np.exp(-total)), rel=1e-4)


def test_quality_without_both_labels(spark, documents):
    docs = documents(["a", None])
    model = quality.fit(docs, spark.createDataFrame([(0, 1)], "doc_id long, quality int"))
    assert {round(r.score, 6) for r in quality.scored(docs, model).collect()} == {0.75}
    assert quality.scored(docs.limit(0), quality.fit(docs.limit(0), spark.createDataFrame([], "doc_id long, quality int"))).count() == 0
