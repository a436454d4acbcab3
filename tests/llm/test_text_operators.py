import re
from collections import Counter
from math import log10
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from chainsleuth.llm import decontamination, licence_texts, licences, line_chunks, simhash, suffix_tree

SPACED, ALPHANUMERIC = re.compile(r"[^\x20\x09-\x0D]+"), re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(pattern, text):
    return pattern.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_fingerprint(text):
    own = words(SPACED, text)
    hashes = [xxhash.xxh64_intdigest(" ".join(own[i : i + 3]).encode(), 42) for i in range(max(1, len(own) - 2))] if own else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints(documents, odd_texts):
    found = {r.doc_id: r.fp % 2**64 for r in simhash.fingerprints(documents(odd_texts)).collect()}
    assert found == {i: plain_fingerprint(t) for i, t in enumerate(odd_texts)}


def test_golay_keys_meet_within_two_bits():
    table, rng = simhash._corrections(), np.random.default_rng(1)
    a = rng.integers(0, 1 << 23, 3000)
    b = a ^ (1 << rng.integers(0, 23, 3000)) ^ (1 << rng.integers(0, 23, 3000))
    keys = simhash.golay_keys(a, table), simhash.golay_keys(b, table)
    assert all(set(x) & set(y) for x, y in zip(*map(np.ndarray.tolist, keys)))
    assert {len(set(x)) for x in keys[0].tolist()} == {1, 6}


@pytest.mark.parametrize("pairwise", [64, 2])
def test_links_join_what_differs_in_two_bits(spark, monkeypatch, pairwise):
    monkeypatch.setattr(simhash, "PAIRWISE", pairwise)
    base = 0x0F0F_1234_5678_9ABC
    values = [base, base ^ 1, base ^ 3, base ^ 7 ^ (1 << 40), base ^ (1 << 63) ^ (1 << 30), base ^ 0b11111, 0, 1 << 62]
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    edges = simhash.connected_components(simhash.links(spark.createDataFrame([(v,) for v in signed], "fp long")))
    found = {r.node: r.component for r in edges.collect()}
    group = list(range(len(signed)))
    for _ in group:
        for i, a in enumerate(signed):
            for j, b in enumerate(signed):
                if ((a ^ b) % 2**64).bit_count() <= 2:
                    group[i] = group[j] = min(group[i], group[j])
    same = lambda i, j: found.get(signed[i], signed[i]) == found.get(signed[j], signed[j])
    assert all(same(i, j) == (group[i] == group[j]) for i in range(len(signed)) for j in range(len(signed)))


def test_near_duplicates_keep_one_of_each_group(documents, odd_texts):
    docs = documents(odd_texts)
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert [r.doc_id for r in kept.orderBy("doc_id").collect()] == [0, 3, 4, 5, 7, 8, 9, 10, 11]
    assert simhash.near_duplicates(documents([])).count() == 0


def test_passages_are_found_word_for_word(spark, documents, odd_texts):
    ten = "one two three four five six seven eight nine ten"
    texts = [*odd_texts, f"start {ten.upper()}, eleven", f"{ten} {ten}", "one two three four five six seven eight nine", "short item!", "a short, item"]
    items = spark.createDataFrame([(1, ten + " eleven"), (2, "Short item"), (3, None), (4, " "), (5, ten)], "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.find_passages(documents(texts), items).withColumn("hit", decontamination.words_hit(F.col("matches"))).collect()}
    n = len(odd_texts)
    assert {i: r.n_words for i, r in found.items()} == {i: len(words(ALPHANUMERIC, t)) for i, t in enumerate(texts)}
    assert {i: r.hit for i, r in found.items() if r.hit} == {n: 11, n + 1: 20, n + 3: 2, n + 4: 2}
    assert {m.item_id for m in found[n].matches} == {1, 5}
    assert decontamination.without_benchmark_text(documents(texts), items).count() == len(texts) - 4
    assert decontamination.find_passages(documents(texts), items.limit(0)).where(F.size("matches") > 0).count() == 0


def test_passages_are_found_in_proximity(spark, documents):
    item = spark.createDataFrame([(1, "one two three four five")], "item_id long, text string")
    texts = ["one two three four five", "one two so three four five", "five one", "one two three x x x x four five"]
    found = {r.doc_id: [m.exact for m in r.matches] for r in decontamination.find_passages(documents(texts), item, slop=1).collect()}
    assert found[0] == [True] and found[1] and not any(found[1]) and found[2] == found[3] == []


def test_many_passages_take_several_passes(spark, documents, monkeypatch):
    monkeypatch.setattr(decontamination, "PASSAGES", 2)
    items = spark.createDataFrame([(i, f"item{i} text") for i in range(7)], "item_id long, text string")
    found = decontamination.find_passages(documents([" ".join(f"item{i} text" for i in range(7)), "none"]), items).collect()
    assert {r.doc_id: len(r.matches) for r in found} == {0: 7, 1: 0}


def test_licences(documents, odd_texts):
    texts = [*odd_texts, "x\nLicensed under the Apache License, Version 2.0.", "Released under the MIT License.", "the license of the work is under review", "All rights reserved. CC BY", "GNU General Public License general public license"]
    found = {r.doc_id: r for r in licences.find_licences(documents(texts)).collect()}
    n = len(odd_texts)
    assert {i: r.labels for i, r in found.items() if r.labels} == {n: ["apache"], n + 1: ["mit"]}
    assert {i: [(p.label, p.start) for p in r.phrases] for i, r in found.items() if r.phrases} == {n + 3: [("cc-by", 3), ("reserved", 0)], n + 4: [("gpl", 1), ("gpl", 4)]}
    assert all(0 <= r.score <= 1 for r in found.values())
    assert licences.find_licences(documents([])).count() == 0


def test_each_licence_of_a_notice_file_is_found(documents):
    wording = {phrase: text for _, text, phrase in licence_texts.SENTENCES}
    notice = "\n".join(["Released under the MIT License", *(wording[p] for p in ("with or without fee", "source and binary forms", "waived all copyright"))])
    found = {r.doc_id: r for r in licences.find_licences(documents([notice, *["released under the license"] * 20])).collect()}
    assert found[0].labels == ["bsd", "cc0", "isc", "mit"] and found[0].score == 1
    assert not any(found[i].labels for i in range(1, 21))


def test_licence_files_titles_and_identifiers(documents):
    filler = "some ordinary words about rivers and stones that have no licence in them " * 30
    changed = licence_texts.MIT.replace("without restriction", "wholly without any restriction").replace("express or implied", "either express or else implied")
    texts = {
        f"{filler}{licence_texts.BSD}\n{filler}": ["bsd"],
        f"# {changed}": ["mit"],
        "MIT License\n\nCopyright (c) 2020 A. Person": ["mit"],
        "// SPDX-License-Identifier: Apache-2.0\nint main() {}": ["apache"],
        "# SPDX-License-Identifier: GPL-3.0-or-later": ["gpl"],
        licence_texts.GPL.replace("GNU General", "GNU Lesser General"): ["lgpl"],
        f"{licence_texts.APACHE}\n{licence_texts.ZLIB}\n{licence_texts.ISC}": ["apache", "isc", "zlib"],
        "this software may be used by any person for any purpose, without fee or charge": [],
        filler: [],
    }
    found = {r.doc_id: r.labels for r in licences.find_licences(documents([*texts, *[filler] * 20])).collect()}
    assert [found[i] for i in range(len(texts))] == list(texts.values())


def test_licence_phrases_match_a_plain_search(documents):
    rng = np.random.default_rng(11)
    texts = [" ".join(rng.choice(["cc", "by", "CC", "general", "public", "license", "all", "rights", "reserved", "é"], rng.integers(0, 40))) for _ in range(300)]
    for r in licences.find_licences(documents(texts)).collect():
        own = words(ALPHANUMERIC, texts[r.doc_id])
        wanted = {(label, i) for phrase, label in licences.PHRASES.items() for i in range(len(own)) if own[i : i + len(phrase.split())] == phrase.split()}
        assert {(p.label, p.start) for p in r.phrases} == wanted and len(r.phrases) == len(wanted) and r.n_words == len(own)


def test_repeated_passages_are_removed_once(documents, odd_texts):
    passage = "\n".join(f"shared line {i} of a passage" for i in range(40))
    texts = [*odd_texts, f"own start\n{passage}\nown end", f"another\nbeginning\n{passage}", "unique\nlines\nonly"]
    found = {r.doc_id: r for r in line_chunks.without_repeated_chunks(documents(texts)).collect()}
    n = len(odd_texts)
    assert found[0].text is None and found[0].n_lines == 0
    assert found[n].text == texts[n] and found[n + 2].text == texts[n + 2]
    assert 30 <= found[n + 1].n_removed <= 40 and found[n + 1].text.startswith("another\nbeginning")
    assert all(line in texts[i].split("\n") for i, r in found.items() if r.text for line in r.text.split("\n"))


@pytest.mark.parametrize("n_lines", [1, 2, 3, 6])
def test_short_passages_are_removed_whole(documents, n_lines):
    every = [f"w{i}" for i in range(60)]
    size = 60 // n_lines
    lines = [" ".join(every[i : i + size]) for i in range(0, 60, size)]
    if n_lines == 6:
        lines[2:2] = ["", "Heading"]
    passage = "\n".join(lines)
    texts = [f"first\n{passage}\nend", f"Title\n\n{passage}\nlast words", passage, f"stock sentence: {' '.join(every[:12])}\nown", f"stock sentence: {' '.join(every[:12])}\nother"]
    found = {r.doc_id: r.text for r in line_chunks.without_repeated_chunks(documents(texts)).collect()}
    assert [found[i] for i in range(5)] == [texts[0], "Title\n\nlast words", "", *texts[3:]]


def test_short_lines_in_common_stay(documents):
    texts = [f"own {i}\nbody {i}\n}}\n" for i in range(20)] + ["漢字" * 20 + "\n" + "仮名" * 20] * 2
    found = {r.doc_id: r.text for r in line_chunks.without_repeated_chunks(documents(texts)).collect()}
    assert [found[i] for i in range(21)] == texts[:21] and found[21] == ""


def test_line_chunks_cover_all_lines():
    lines = [str(i % 7).encode() for i in range(100)]
    chunks = line_chunks.line_chunks(lines)
    assert chunks[0][0] == 0 and chunks[-1][1] == 100 and all(a[1] == b[0] for a, b in zip(chunks, chunks[1:]))


def test_word_frequencies_and_suffix_tree(documents, odd_texts):
    learn, scored = [*odd_texts, "the cat sat on the mat"] * 2, [*odd_texts, "the cat sat", "zqx jvw kkq"]
    counts = Counter(w for t in learn for w in words(SPACED, t))
    total = sum(counts.values()) + len(learn)
    smooth = lambda c: log10((c + 0.1) / (total + 0.1 * (len(counts) + 2)))
    found = {r.doc_id: r for r in suffix_tree.score_texts(documents(scored), documents(learn)).collect()}
    for i, text in enumerate(scored):
        own, r = words(SPACED, text), found[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own) + 1, sum(w in counts for w in own) + 1, total)
        assert r.base_score == pytest.approx(sum(smooth(counts[w]) for w in own) + smooth(len(learn)))
        assert -1e9 < r.score < 0
    assert found[len(odd_texts)].score > found[len(odd_texts) + 1].score
    nothing = suffix_tree.score_texts(documents(["a b"]), documents([])).first()
    assert nothing.n_known == 0 and nothing.train_tokens == 0 and nothing.score < 0


def test_scores_do_not_depend_on_what_is_sent_to_tasks(documents, odd_texts, monkeypatch):
    learn, scored = documents([*odd_texts, "the cat sat on the mat", "the dog sat"] * 6), documents([*odd_texts, "the cat sat", "the zqx sat"])
    found = []
    for share in (suffix_tree.HEAD_SHARE, 1.0):
        monkeypatch.setattr(suffix_tree, "HEAD_SHARE", share)
        monkeypatch.setattr(suffix_tree, "RUN_SHARE", share)
        found.append({r.doc_id: (r.n_known, r.base_score, r.score) for r in suffix_tree.score_texts(scored, learn).collect()})
    assert all(found[0][i] == pytest.approx(found[1][i], rel=1e-6) for i in found[0])


def test_scores_do_not_depend_on_the_parts_that_places_are_counted_in(documents, odd_texts, monkeypatch):
    rng = np.random.default_rng(7)
    texts = [*odd_texts[:7], *(" ".join(f"w{i}" for i in rng.zipf(1.5, 30) % 40) for _ in range(300))]
    docs, condition, found = documents(texts), F.col("doc_id") % 5 != 0, []
    for places, learn in ((suffix_tree.PART_PLACES, docs.where(condition)), (suffix_tree.PART_PLACES, condition), (200, condition)):
        monkeypatch.setattr(suffix_tree, "PART_PLACES", places)
        found.append({r.doc_id: tuple(r)[1:] for r in suffix_tree.score_texts(docs, learn).collect()})
    assert len(found[0]) == len(texts)
    assert all(found[0][i] == pytest.approx(other[i], rel=1e-6) for other in found[1:] for i in found[0])


def test_scoring_takes_little_disk(spark, documents):
    rng = np.random.default_rng(8)
    docs = documents([" ".join(f"w{i}" for i in rng.zipf(1.3, 1000) % 50_000) for _ in range(2000)])
    held = lambda: sum(f.stat().st_size for d in spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs() for f in Path(d.getPath()).rglob("shuffle_*.data"))
    before = held()
    scores = suffix_tree.score_texts(docs, F.col("doc_id") % 10 != 0)
    assert len(scores.collect()) == 2000
    assert held() - before < 15 * 2_000_000


def test_a_phrase_stays_known_as_the_corpus_grows(documents):
    rng = np.random.default_rng(2)
    phrase = ["amber kettle hums"] * 6 + ["amber", "kettle", "hums"] * 20
    other = [" ".join(f"w{i}" for i in rng.integers(0, 5000, 400)) for _ in range(2000)]
    scored = documents(["amber kettle hums", "hums amber kettle"])
    for learn in (phrase, phrase + other):
        score = {r.doc_id: r.score for r in suffix_tree.score_texts(scored, documents(learn)).collect()}
        assert score[0] > score[1] + 0.5


def test_next_classes_sum_to_one(documents):
    counts = suffix_tree.corpus_counts(documents(["abab abab cdcd", "abba"] * 50))
    tree = suffix_tree.SpellingTree.fitted(suffix_tree.kept_contexts(counts), np.ones(256))
    assert (10.0**tree.log_next.astype(float)).sum(axis=1) == pytest.approx(1, abs=1e-4)
    assert len(tree.log_next) > 1


def test_words_are_scored_from_the_longest_kept_context(documents):
    learn = ["red fox runs", "red fox sleeps", "blue fox runs", "blue owl runs"] * 50 + ["red owl", "owl"] * 20
    score = {r.doc_id: r.score for r in suffix_tree.score_texts(documents(["red fox runs", "fox red runs", "blue owl runs", "red owl runs", "owl", ""]), documents(learn)).collect()}
    assert score[0] > score[1] + 2 and score[2] > score[3]
    assert score[4] == pytest.approx(log10(20 / 240), abs=0.05)


def plain_next_words(learn):
    """(words, p): p(context, word) by the definition of the tree, from dictionaries."""
    runs = [Counter(), Counter(), Counter()]
    for text in learn:
        own = ["", *words(SPACED, text), ""]
        runs[0].update(own[1:])
        runs[1].update(zip(own, own[1:]))
        runs[2].update(zip(own, own[1:], own[2:]))
    one, two, three = runs
    total, mass = sum(one.values()), sum(one.values()) + len(one) + 1
    size = lambda context: one[context[0]] if len(context) == 1 else two[context]
    followers = {}
    for run, n in [*two.items(), *three.items()]:
        if n >= suffix_tree.LEAST_COUNT:
            followers.setdefault(run[:-1], {})[run[-1]] = n
    kept = {}
    for context, nexts in followers.items():
        of, k = size(context), len(nexts)
        expected = {w: one[w] / total if len(context) == 1 else two[context[1], w] / one[context[1]] for w in nexts}
        rest = of - sum(nexts.values())
        gained = sum(n * np.log(n / of / expected[w]) for w, n in nexts.items()) + (rest * np.log(rest / of / max(1e-9, 1 - sum(expected.values()))) if rest else 0)
        if 2 * gained > k * (1 - 2 / (9 * k) + suffix_tree.LEAST_DEVIATION * (2 / (9 * k)) ** 0.5) ** 3:
            kept[context] = (rest + suffix_tree.DISCOUNT * k) / of

    def p(context, word):
        if not context:
            return (one[word] + (word == "")) / mass
        inner = p(context[1:], word)
        if context not in kept:
            return inner
        n = followers[context].get(word, 0)
        return max(0, n - suffix_tree.DISCOUNT) / size(context) + kept[context] * inner

    return list(one), p, kept


def test_word_tree_matches_a_plain_version(documents):
    rng = np.random.default_rng(4)
    letters = list("abcdefgh")
    after = {(v, w): rng.choice(letters) for v in letters for w in letters}

    def text():
        own = list(rng.choice(letters, 2))
        while rng.random() < 0.9:
            own.append(after[own[-2], own[-1]] if rng.random() < 0.7 else rng.choice(letters))
        return " ".join(own)

    learn, scored = [text() for _ in range(400)] + ["", "a a"], [text() for _ in range(60)] + ["", None, "h g f e d c b a"]
    every, p, kept = plain_next_words(learn)
    assert {len(c) for c in kept} == {1, 2}
    # Words never seen have the same small share everywhere, scaled by what each context leaves.
    assert all(0.9 < sum(p(c, w) for w in every) <= 1 + 1e-9 for c in kept)
    for r in suffix_tree.score_texts(documents(scored), documents(learn)).collect():
        own = ["", *words(SPACED, scored[r.doc_id]), ""]
        plain = sum(log10(p(tuple(own[max(0, i - 2) : i]), own[i])) for i in range(1, len(own)))
        assert r.score == pytest.approx(plain, rel=1e-5)


def test_index_of_a_large_partition_is_written_in_small_groups(spark):
    words = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(500_000)), lambda x: (x * 7 + F.col("doc_id")).cast("string")), " ")
    index = decontamination.build_index(spark.range(0, 12, 1, 1).toDF("doc_id").withColumn("text", words))
    (file,) = (urlparse(f).path for f in index.inputFiles())
    written = pq.ParquetFile(file).metadata
    assert index.count() == 12
    assert max(written.row_group(i).total_byte_size for i in range(written.num_row_groups)) < 2 * decontamination.GROUP_BYTES
