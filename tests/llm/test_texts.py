"""Encoding, quality measures, fingerprints and SimHash against plain computations over single texts."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from panelworks.llm import byte_bpe, quality_rules, rare_features, simhash
from panelworks.llm.byte_windows import local_minima, window_hashes

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def bpe(spark):
    return byte_bpe.ByteBpe(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


@pytest.mark.parametrize("window, overlap", [(50_000, 2_000), (64, 24), (1000, 30)])
def test_windows_do_not_change_ids_and_bytes_come_back(clashing_docs, bpe, window, overlap):
    encoded = bpe.encode(clashing_docs, window=window, overlap=overlap)
    assert encoded.columns == [*clashing_docs.columns, "token_ids"]
    rows = encoded.withColumn("back", bpe.bytes(F.col("token_ids"))).collect()
    assert len(rows) == clashing_docs.count()
    whole = byte_bpe._encoding(bpe._file.value, byte_bpe.SPLIT_PATTERN)
    for r in rows:
        assert r.token_ids == whole.encode_ordinary(r.text or "")
        assert bytes(r.back) == (r.text or "").encode()


@pytest.mark.parametrize("vocabulary", ["byte_bpe_multi_50k", "byte_bpe_50k"])
def test_windows_that_start_after_white_space(spark, vocabulary):
    bpe = byte_bpe.ByteBpe(spark, os.path.join(os.environ["TOKENIZER_DIR"], f"{vocabulary}.tiktoken"))
    texts = ["".join("some words here and there, up to a gap in the line of text"[:64 - len(gap)].ljust(64 - len(gap), "x") + gap
                     for _ in range(6)) + "end" for gap in ("\n\n", " \u00a0", "\u00a0\u00a0", "\n\n\n", " \t", "  ")]
    encoded = bpe.encode(spark.createDataFrame([(t,) for t in texts], "text string"), window=64, overlap=24)
    whole = byte_bpe._encoding(bpe._file.value, byte_bpe.SPLIT_PATTERN)
    assert {r.text: r.token_ids for r in encoded.collect()} == {t: whole.encode_ordinary(t) for t in texts}


def test_empty_tables(no_docs, spark, bpe):
    assert bpe.encode(no_docs).count() == 0
    assert simhash.near_duplicates(no_docs).count() == 0
    assert simhash.drop_near_duplicates(no_docs).columns == no_docs.columns
    measured = no_docs.withColumn("measures", quality_rules.measures("text"))
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality_rules.judge(measured, labels).count() == 0


def plain_measures(text):
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    twice = {w for w, n in Counter(windows).items() if n > 1}
    covered = {i + k for i, w in enumerate(windows) if w in twice for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)),
            len(covered))


def test_measures(odd_rows):
    for row in odd_rows:
        assert quality_rules.text_measures(row[1]) == plain_measures(row[1] or "")


@pytest.mark.parametrize("k, n, p", [(0, 10, 0.1), (3, 50, 0.05), (40, 100, 0.3), (99, 100, 0.9), (5, 5, 0.2), (2, 3000, 0.004)])
def test_binomial_cdf(k, n, p):
    exact = sum(math.comb(n, i) * p**i * (1 - p)**(n - i) for i in range(k + 1))
    assert quality_rules.binomial_cdf(k, n, p) == pytest.approx(exact, rel=1e-9)


def test_cutoffs_reject_junk_and_respect_the_risk(spark):
    rng = random.Random(1)
    good = [(i, " ".join(rng.choice(["river", "stone", "walks", "under", "green"]) + str(rng.randint(0, 999)) for _ in range(60)), "en")
            for i in range(3000)]
    # Junk made up for the test, and a stratum with too few labels to prove anything.
    junk = [(10_000 + i, text + " ###" * 60, "en") for i, text, _ in good[:50]]
    few = [(20_000 + i, text + " ###" * 60, "xx") for i, text, _ in good[:50]]
    docs = spark.createDataFrame(good + junk + few, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i, _, _ in good] + [(i, 0) for i, _, _ in junk], "doc_id long, quality int")
    judged = quality_rules.judge(docs.withColumn("measures", quality_rules.measures("text")), labels).collect()
    kept = {r.doc_id for r in judged if r.kept}
    assert sum(i in kept for i, _, _ in good) >= 0.98 * len(good)
    assert not any(i in kept for i, _, _ in junk)
    assert all(i in kept or r for i, r in ((i, next(x.base_failed for x in judged if x.doc_id == i)) for i, _, _ in few))


def test_a_few_hundred_labels_prove_cutoffs(spark):
    # Measures made up for the test: ordinary prose, junk full of symbols, and many languages with a single label.
    prose, junk = (100, 500, 0, 9, 0, 0), (100, 500, 90, 9, 0, 0)
    rows = [(i, lang, prose) for i, lang in enumerate(["de", "en", "es", "fr"] * 300)]
    rows += [(5000 + i, lang, junk) for i, lang in enumerate(["de", "en", "es", "fr"] * 5)]
    rows += [(6000 + i, f"x{i}", prose) for i in range(40)]
    docs = spark.createDataFrame(rows, f"doc_id long, lang string, measures struct<{', '.join(f'{m}: long' for m in quality_rules.MEASURES)}>")
    judged = quality_rules.judge(docs, docs.selectExpr("doc_id", "int(measures.n_symbols = 0) AS quality")).collect()
    assert all(r.kept == (r.measures.n_symbols == 0) for r in judged)


def test_judging_keeps_columns_of_any_name(clashing_docs):
    names = ["_of", "_cutoffs", "_m", "_stratum", "row", "stratum", "_good", "a.b", "kept"]
    docs = clashing_docs.select("doc_id", "text", "lang", quality_rules.measures("text").alias("measures"),
                                *[F.lit(i).alias(name) for i, name in enumerate(names)])
    judged = quality_rules.judge(docs, clashing_docs.selectExpr("doc_id", "1 AS quality"))
    assert judged.columns == ["doc_id", "text", "lang", "measures", *names[:-1], "base_failed", "kept"]
    rows = judged.drop("measures").collect()
    assert len(rows) == clashing_docs.count() and {tuple(r[3:11]) for r in rows} == {tuple(range(8))}
    assert all(r.kept != r.base_failed for r in rows)


def test_a_rule_that_does_not_suit_a_language_leaves_the_others_at_work(spark):
    # Made up for the test: a language written without spaces, whose words are whole sentences.
    good = spark.range(3000).selectExpr("'zz' AS lang", "named_struct('n_words', 100L, 'word_chars', 2500L, 'n_symbols', 0L, "
                                        "'n_lines', 9L, 'n_dup_lines', 0L, 'n_repeat_words', 0L) AS m")
    (row,) = quality_rules.controlled_cutoffs(good, "m", "lang").collect()
    assert row.cutoffs == [None, -4.0, 0.01, 0.2, 0.1]


def test_strata_without_enough_labels_take_no_part_of_the_level():
    assert quality_rules.testable({214: 1, 47: 1, 30: 2}, 0.02, 0.05) == (214, 0.05)
    assert quality_rules.testable({307: 2, 190: 1}, 0.02, 0.05) == (307, 0.025)
    assert quality_rules.testable({30: 4}, 0.02, 0.05) == (math.inf, 0.0)


def plain_print(text, shingle):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + shingle]).encode(), 42) for i in range(max(1, len(words) - shingle + 1))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_text_fingerprints(odd_rows):
    for row in odd_rows:
        for shingle in (1, 3):
            assert simhash.text_fingerprint(row[1], shingle) == plain_print(row[1], shingle)


@pytest.mark.parametrize("most_bits, part", [(3, 2048), (3, 8), (1, 4), (0, 4)])
def test_links_connect_exactly_what_is_near(spark, monkeypatch, most_bits, part):
    monkeypatch.setattr(simhash, "GROUP_PART", part)
    rng = random.Random(most_bits)
    prints = set()
    for _ in range(12):
        centre = rng.getrandbits(64)
        prints |= {centre} | {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for _ in range(12)}
    prints = sorted(prints)
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    parent = {p: p for p in signed}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= most_bits:
                x, y = sorted((root(signed[i]), root(signed[j])))
                parent[y] = x
    links = simhash.links(spark.createDataFrame([(p,) for p in signed], "print long"), most_bits)
    found = {r.node: r.component for r in simhash.connected_components(links).collect()}
    assert {p: found.get(p, p) for p in signed} == {p: root(p) for p in signed}


def test_near_duplicates_keep_one_document(clashing_docs):
    groups = simhash.near_duplicates(clashing_docs).collect()
    assert len(groups) == clashing_docs.count()
    kept = simhash.drop_near_duplicates(clashing_docs).collect()
    assert len(kept) == len({g.component for g in groups})
    least = {g.component: g.component_id for g in groups}
    assert sorted(map(str, least.values())) == sorted(str(r.doc_id) for r in kept)


def test_window_hashes_and_minima_depend_on_the_window_only():
    rng = np.random.default_rng(3)
    data = rng.integers(0, 4, 400).astype(np.uint8)
    for width in (1, 5, 32, 100):
        hashes = window_hashes(data, width)
        strings = [data[i:i + width].tobytes() for i in range(len(data) - width + 1)]
        assert len(set(zip(strings, hashes.tolist()))) == len(set(strings)) == len(set(hashes.tolist()))
    values = rng.integers(0, 50, 300).astype(np.uint64)
    chosen = {j for i in range(300 - 10) for j in range(i, i + 11) if values[j] == values[i:i + 11].min()}
    assert set(local_minima(values, 11).tolist()) == chosen


def test_evenness_is_the_entropy_sum(odd_rows):
    data = (odd_rows[5][1][:700]).encode()
    for window in (4, 16, 64):
        want = [sum(c * math.log2(c) for c in Counter(data[i:i + window]).values()) for i in range(len(data) - window + 1)]
        assert rare_features.evenness(np.frombuffer(data, np.uint8), window) / 65536 == pytest.approx(want, abs=1e-3)


def test_digests_tell_edited_texts_from_others(spark, odd_rows):
    texts = [r[1] for r in odd_rows]
    digests = rare_features.text_digests(texts)
    assert digests == [rare_features.text_digests([t])[0] for t in texts]
    assert digests[0] == digests[1] == ""
    long = [t for t in texts[18:] if len(t) > 400]
    for a, b in zip(long, long[1:]):
        edited = a[:len(a) * 3 // 4] + b[:len(a) // 4]
        x, y, z = rare_features.text_digests([a, edited, b])
        assert rare_features.digest_likeness(x, y) > 0.4 > 0.3 > rare_features.digest_likeness(x, z)
        assert rare_features.digest_likeness(x, x) == 1.0


def test_likeness_of_a_part_does_not_depend_on_lengths(odd_rows):
    words = [w for r in odd_rows if r[1] for w in r[1][:5000].split()]
    shuffled = np.random.default_rng(3).permutation(np.array(words * (1 + 4000 // len(words)), dtype=object))
    whole = " ".join(f"{w}{i % 97}" for i, w in enumerate(shuffled))
    other = " ".join(f"{i % 89}{w}" for i, w in enumerate(shuffled[::-1]))
    for start in (0, 1111):
        for part in (300, 700, 800, 1500, 1600, 6000):
            for total in (1700, 7000, 16_000):
                if start + part <= total:
                    a, b, c = rare_features.text_digests([whole[start:start + part], whole[:total], other[:total]])
                    assert rare_features.digest_likeness(a, b) > 0.85 > 0.3 > rare_features.digest_likeness(a, c)


def test_digests_of_empty_short_and_missing_texts():
    short = rare_features.text_digests([None, "", "a", "ab", "a", "a short text", "\0"])
    assert short[0] == short[1] == "" and short[2] == short[4]
    assert len({*short[2:4], short[5], short[6]}) == 4
    assert rare_features.text_digests([]) == [] and rare_features.text_digests([None]) == [""]
    assert rare_features.digest_likeness(None, "") == 1.0 and rare_features.digest_likeness("", short[2]) == 0.0
