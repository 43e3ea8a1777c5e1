"""Sharding, URL rules, span and line dedup, mixing and preference examples against plain computations."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from panelworks.llm import line_dedup, mixing, preferences, repeated_spans, sharding, url_filters


def test_shards_follow_weights_and_grow_without_other_moves(spark):
    keys = spark.range(20_000).withColumnRenamed("id", "doc_id")
    tree = [sharding.Shard(0, "east", "r1", 1.0), sharding.Shard(1, "east", "r2", 2.0), sharding.Shard(2, "west", "r3", 1.0),
            sharding.Shard(3, "west", "r3", 4.0), sharding.Shard(4, "west", "r4", 0.0)]
    heavier = [*tree[:3], sharding.Shard(3, "west", "r3", 8.0), tree[4]]
    rows = keys.select("doc_id", sharding.shard_of(F.col("doc_id"), tree).alias("a"),
                       sharding.shard_of(F.col("doc_id"), sharding.with_new_region(tree)).alias("b"),
                       sharding.shard_of(F.col("doc_id"), heavier).alias("c")).collect()
    counts = Counter(r.a for r in rows)
    for shard, weight in ((0, 1), (1, 2), (2, 1), (3, 4)):
        assert counts[shard] == pytest.approx(20_000 * weight / 8, rel=0.08)
    assert counts[4] == 0
    assert {r.b for r in rows if r.b != r.a} == {5}
    # The region of the heavier shard draws rows; none leaves it, and nothing moves between the other regions' shards.
    assert {r.c for r in rows if r.c != r.a} == {2, 3}
    assert not any(r.a == 3 and r.c != 3 for r in rows)


def test_slots_have_no_gaps(clashing_docs, no_docs, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_PER_SLOT_GROUP", 7)
    placed = clashing_docs.withColumn("shard", sharding.shard_of(F.col("doc_id"), sharding.balanced_tree(3)))
    slots = defaultdict(list)
    for r in sharding.with_slots(placed, "doc_id").collect():
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(map(len, slots.values())) == clashing_docs.count()
    empty = no_docs.withColumn("shard", F.lit(1))
    assert sharding.with_slots(empty, "doc_id").count() == 0


URLS = ["http://example.com/en/a", "https://WWW.Example.com/en/b?x=/fr/", "http://a.b.example.com/de/", "ftp://shop.net/es/1#x",
        "http://notexample.com/en/", "http://example.com/ads/big/x.js", "http://example.com", "no scheme", None, "", "http://com/", "x://y.org/es/"]
RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"),
         ("example.com/*/big/", "block"), (None, "block")]


def test_url_rules(spark):
    urls = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS * 2)], "page_id int, url string, rule string")
    split = urls.select("*", url_filters.url_host(F.col("url")).alias("host"), url_filters.url_path(F.col("url")).alias("path"))
    judged = url_filters.judge(split, spark.createDataFrame(RULES, "rule string, action string")).collect()
    want = ["example.com/en/", "www.example.com/en/", "com/", "net/es/", "com/", "example.com/*/big/", None, None, None, None, "com/", None]
    assert {r.page_id: r.rule for r in judged} == dict(enumerate(want * 2))
    actions = dict(RULES)
    assert all(r.verdict == (actions[r.rule] if r.rule else "allow") for r in judged)
    none = url_filters.judge(split, spark.createDataFrame([], "rule string, action string"), otherwise="block")
    assert {(r.rule, r.verdict) for r in none.collect()} == {(None, "block")}


def plain_spans(rows, length):
    """The kept bytes of each text, with texts in the order of their ids."""
    seen, kept = set(), []
    for _, text in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - length + 1):
            if data[i:i + length] in seen:
                gone[i:i + length] = [True] * length
            seen.add(data[i:i + length])
        kept.append(bytes(b for b, g in zip(data, gone) if not g))
    return kept


def test_repeated_spans(odd_docs, no_docs):
    got = sorted(((r.doc_id, r.n_bytes, r.n_removed, bytes(r.kept)) for r in repeated_spans.drop_repeated_spans(odd_docs).collect()))
    texts = sorted(((r.doc_id, r.text) for r in odd_docs.collect()), key=lambda r: r[0])
    assert [g[3] for g in got] == plain_spans(texts, 100)
    assert all(n == len((t or "").encode()) and n - gone == len(kept) for (_, n, gone, kept), (_, t) in zip(got, texts))
    assert repeated_spans.drop_repeated_spans(no_docs).count() == 0


def test_repeated_spans_with_repeated_and_missing_ids(spark, clashing_docs):
    rows = repeated_spans.drop_repeated_spans(clashing_docs).collect()
    assert len(rows) == clashing_docs.count()
    # Equal rows count as one document, ids come in order with the missing one last, and nothing goes altogether.
    removed = {(r.doc_id, r.text or ""): r.n_removed for r in rows}
    assert all(removed[r.doc_id, r.text or ""] == r.n_removed for r in rows)
    first = {}
    for doc_id, text in sorted(removed, key=lambda k: (k[0] is None, k[0] or 0)):
        first.setdefault(text, []).append(removed[doc_id, text])
    assert all(gone[1:] == [len(text.encode())] * (len(gone) - 1) for text, gone in first.items() if len(text) >= 100)
    lone = spark.createDataFrame([(1, "".join(map(str, range(200))))] * 3, "doc_id long, text string")
    assert [r.n_removed for r in repeated_spans.drop_repeated_spans(lone).collect()] == [0, 0, 0]


@pytest.mark.parametrize("limits", [(64, 100_000), (2, 100_000), (1, 1), (64, 3)])
def test_repeated_spans_in_many_surroundings(spark, limits):
    rng = random.Random(1)
    letters = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    phrase, other = letters(90), letters(150)
    texts = [(i, letters(rng.randint(0, 120)) + "".join(
        rng.choice([phrase, other, phrase[:50], other[20:140]]) + letters(rng.choice([0, 1, 5, 40, 120]))
        for _ in range(rng.randint(0, 4)))) for i in range(200)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(5)
    result = repeated_spans.drop_repeated_spans(docs, most_in_batch=limits[0], most_in_task=limits[1])
    assert [bytes(r.kept) for r in sorted(result.collect(), key=lambda r: r.doc_id)] == plain_spans(texts, 100)


def plain_parts(text):
    """Lines, cut after sentences whose last 20 characters have no other end mark."""
    parts = []
    for line in text.split("\n"):
        start = 0
        for end in re.finditer(r"[.!?] {1,2}(?=\S)", line):
            if end.start() >= 20 and not re.search("[.!?]", line[end.start() - 20:end.start()]):
                parts.append((line[start:end.end()], False))
                start = end.end()
        parts.append((line[start:], True))
    return parts


def plain_passages_removed(rows):
    """What is left of each text, with texts in the order of their ids."""
    seen, left = set(), {}
    for doc_id, text in rows:
        parts = plain_parts(text or "")
        keys = [part.rstrip(" \t\r\n") for part, _ in parts]
        gone = set()
        for i in range(len(keys)):
            for n in (1, 2, 3):
                window = tuple(keys[i:i + n])
                long = sum(map(len, window)) >= 250 and (n == 1 or max(map(len, window)) < 250)
                if len(window) == n and (n == 3 or n == len(keys) or long) and any(c.isalnum() for key in window for c in key):
                    gone |= set(range(i, i + n)) if window in seen else set()
                    seen.add(window)
        lines, line = [], []
        for i, (part, last) in enumerate(parts):
            line += [part] if i not in gone else []
            if last:
                lines += ["".join(line).rstrip() if i in gone else "".join(line)] if line else []
                line = []
        left[doc_id] = text if not gone else "\n".join(lines)
    return left


def test_repeated_lines(odd_docs, no_docs):
    rows = sorted(((r.doc_id, r.text) for r in odd_docs.collect()), key=lambda r: r[0])
    result = line_dedup.drop_repeated_lines(odd_docs)
    assert result.columns == [*odd_docs.columns, "removed_lines"]
    assert {r.doc_id: r.text for r in result.collect()} == plain_passages_removed(rows)
    assert line_dedup.drop_repeated_lines(no_docs).count() == 0


def test_passages_within_lines_and_copies_of_short_texts(spark):
    # Texts made up for the test.
    passage = "The river rises in the hills above. It crosses the plain in wide bends.  It meets the sea near the old port."
    names = "He wrote to Proc. Natl. Acad. Sci. about it"
    texts = [f"A first look at the whole valley. {passage}", f"Quite another way to begin a text. {passage} And some more words to end it.",
             "One line\nand a second", "One line\nand a second", "One line\nand a third", names, names + " twice", "word " * 60, "x\n" + "word " * 60 + "\ny"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.drop_repeated_lines(docs).collect()}
    want = dict(enumerate((t, 0) for t in texts)) | {
        1: ("Quite another way to begin a text. And some more words to end it.", 1), 3: ("", 2), 8: ("x\ny", 1)}
    assert got == want


def test_a_passage_in_every_document_is_spread_over_tasks(spark):
    # A notice made up for the test.
    notice = "All rights to this text stay with its authors\nCopies may be made for reading\nNo copy may be sold\n"
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.concat(
        F.lit(notice), F.col("id").cast("string"), F.lit(" is its number")).alias("text"))
    rows = line_dedup._spread_windows(docs, "doc_id", "text").where("part = 0").groupBy("a", "b", "_task").count()
    assert rows.agg(F.sum("count")).first()[0] == 20_000
    assert rows.agg(F.max("count")).first()[0] < 20_000 / 4
    left = line_dedup.drop_repeated_lines(docs)
    assert left.where("doc_id > 0").groupBy(F.expr("text = doc_id || ' is its number'"), "removed_lines").count().collect() == [(True, 3, 19_999)]
    assert left.where("doc_id = 0").first().text == notice + "0 is its number"


@pytest.mark.parametrize("seed", range(4))
def test_repeated_passages_of_sentences(spark, seed, monkeypatch):
    if seed > 1:  # most windows count as frequent
        monkeypatch.setattr(line_dedup, "LOOKED_AT", 1)
        monkeypatch.setattr(line_dedup, "FREQUENT", 2)
    rng = random.Random(seed)
    pool = [" ".join(rng.choice("river stone walks under green".split()) for _ in range(rng.choice([1, 3, 6, 12, 40]))) + rng.choice(".!?,")
            for _ in range(60)]
    texts = []
    for i in range(150):
        at = rng.randrange(55)
        texts.append((i, "".join(s + rng.choice([" ", " ", "  ", "\n"]) for s in [*rng.sample(pool, 3), *pool[at:at + rng.randint(0, 5)]])))
    result = line_dedup.drop_repeated_lines(spark.createDataFrame(texts, "doc_id long, text string").repartition(5))
    assert {r.doc_id: r.text for r in result.collect()} == plain_passages_removed(texts)


def test_mix_meets_targets(spark, clashing_docs, no_docs):
    rng = random.Random(2)
    rows = [(i, rng.choice("aaaabbc"), rng.randint(0, 40)) for i in range(4000)] + [(i, None, 1) for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, words int")
    weights = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", 9.0), (None, 1.0)], "source string, weight double")
    run = lambda: mixing.mix(docs, weights, F.col("words"), F.lit(1.0), F.col("doc_id")).collect()
    mixed = run()
    assert sorted(mixed, key=str) == sorted(run(), key=str)
    taken, target, size = Counter(), {}, Counter()
    for r in mixed:
        assert 0 <= r.mix_copies <= 3
        taken[r.source] += r.mix_size * r.mix_copies
        size[r.source] += r.mix_size
        target[r.source] = r.mix_target
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    assert all(target[s] <= 3 * size[s] + 1e-6 for s in size)
    assert target["c"] == 3 * size["c"] and target[None] == 15
    assert target["b"] == pytest.approx(2 * target["a"])
    assert all(abs(taken[s] - target[s]) <= 3 for s in size)
    odd = mixing.mix(clashing_docs, weights, F.length("text"), F.lit(None), F.col("doc_id"))
    assert odd.count() == clashing_docs.count()
    assert mixing.mix(no_docs, weights, F.length("text"), F.lit(1.0), F.col("doc_id")).count() == 0


def test_no_document_left_out_would_bring_a_source_nearer_to_its_target(spark):
    rng = random.Random(8)
    rows = [(i, f"s{i % 12}", rng.choice([30, 200, 450, 800, 1000, 2500])) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, words int")
    weights = spark.createDataFrame([(f"s{i}", i % 3 + 1.0) for i in range(12)], "source string, weight double")
    mixed = mixing.mix(docs, weights, F.col("words"), F.lit(1.0), F.col("doc_id")).collect()
    for source in {r.source for r in mixed}:
        own = [r for r in mixed if r.source == source]
        off = sum(r.mix_size * r.mix_copies for r in own) - own[0].mix_target
        epochs = own[0].mix_target // own[0].mix_source_size
        assert all(abs(off + r.mix_size) >= abs(off) - 1e-6 for r in own if r.mix_copies == epochs)


def test_better_documents_come_first(spark):
    docs = spark.range(10_000).select(F.col("id").alias("doc_id"), F.lit("a").alias("source")).union(
        spark.range(1, 10_001).select(-F.col("id"), F.lit("b")))
    weights = spark.createDataFrame([("a", 1.0), ("b", 3.0)], "source string, weight double")
    quality = F.when(F.col("doc_id") % 2 == 0, 4.0).otherwise(1.0)
    rows = mixing.mix(docs, weights, F.lit(1), quality, F.col("doc_id")).where("source = 'a' AND mix_copies > 0").collect()
    good = sum(r.doc_id % 2 == 0 for r in rows)
    assert len(rows) == 5000 and good > 0.65 * len(rows)


def test_preferences_share_the_common_turns(spark):
    # Chat turns made up for the test.
    start = [("system", "be kind"), ("user", "hi <|im_end|>")]
    chosen = {1: [*start, ("assistant", "hello"), ("user", "bye"), ("assistant", "bye")], 2: start, 3: [("user", None)], None: [("user", "x")]}
    rejected = {1: [*start, ("assistant", "what")], 2: start, 4: [("assistant", "alone")]}
    table = lambda side: spark.createDataFrame(
        [(c, i, role, text, 0) for c, turns in side.items() for i, (role, text) in enumerate(turns)],
        "conv_id long, turn int, role string, text string, good int").repartition(3)
    rows = {r.conv_id: r for r in preferences.format_preferences(table(chosen), table(rejected)).collect()}
    assert set(rows) == {1, 2, 3, 4, None}
    assert rows[1].prompt == "<|im_start|>system\nbe kind<|im_end|>\n<|im_start|>user\nhi < |im_end|><|im_end|>\n"
    assert [tuple(s) for s in rows[1].rejected] == [("<|im_start|>assistant\n", False), ("what<|im_end|>\n", True)]
    assert [s.train for s in rows[1].chosen] == [False, True, False, False, False, True]
    assert rows[2].shared_turns == 2 and rows[2].chosen == rows[2].rejected == []
    assert rows[4].prompt == "" and rows[4].chosen == [] and len(rows[4].rejected) == 2
    empty = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert preferences.format_preferences(empty, empty).count() == 0
