"""Shingle join, prefix trie and lexical search against plain computations over small tables."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest

from panelworks.llm import lexical_search, prefix_trie, shingle_join

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


# --- shingle join ----------------------------------------------------------------

def shingles(text, n=5):
    words = (text or "").encode().lower().split()
    return frozenset(b" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))) if words else frozenset()


def linked_groups(rows, percent=80):
    """(doc_id, number of shingles, smallest linked id) by comparing every two texts."""
    sets = [shingles(text) for _, text in rows]
    group = list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                group[root(i)] = root(j)
    ids = defaultdict(list)
    for i, (doc, _) in enumerate(rows):
        ids[root(i)].append(doc)
    smallest = {r: min((d for d in held if d is not None), default=None) for r, held in ids.items()}
    return sorted(((doc, len(sets[i]), smallest[root(i)]) for i, (doc, _) in enumerate(rows)), key=str)


def joined(docs):
    found = shingle_join.similar_texts(docs)
    assert found.columns == ["doc_id", "n_shingles", "component_id"]
    return sorted((tuple(r) for r in found.collect()), key=str)


def test_linked_texts_of_odd_tables(odd_docs, clashing_docs, no_docs):
    for docs in (odd_docs, clashing_docs, no_docs):
        assert joined(docs) == linked_groups([(r.doc_id, r.text) for r in docs.collect()])


@pytest.mark.parametrize("crowd, seed", [(64, 1), (2, 2), (2, 3)])
def test_crowds_of_edited_copies(spark, monkeypatch, crowd, seed):
    monkeypatch.setattr(shingle_join, "CROWD", crowd)
    rng = random.Random(seed)
    word = [f"w{i}" for i in range(400)]
    rows = []
    for _ in range(6):
        # Copies of one text with up to six words replaced, cut or added; many lie close to the limit.
        base = [rng.choice(word) for _ in range(rng.randint(40, 120))]
        for _ in range(40):
            copy = list(base)
            for _ in range(rng.randint(0, 6)):
                at = rng.randrange(len(copy))
                copy[at:at + rng.randint(0, 2)] = [rng.choice(word)] * rng.randint(0, 2)
            rows.append((len(rows), " ".join(copy)))
    expected = linked_groups(rows)
    assert 10 < len({c for *_, c in expected}) < 200
    assert joined(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)) == expected


# --- prefix trie -----------------------------------------------------------------

def plain_trie(conversations):
    """The trie's rows from ``{conv_id: [(role, text), ...]}``, each prefix looked at by itself."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    rows = []
    for node, held in members.items():
        below = [n for n in members if n[:len(node)] == node]
        parents = {n[:-1] for n in members if n}
        ends = sorted(c for c in held if len(conversations[c]) == len(node))
        rows.append((min(held), len(node), min(members[node[:-1]]) if node else None, len(held),
                     sum(len(n) == len(node) + 1 for n in below), sum(n not in parents for n in below),
                     sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
                     hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(rows, key=str)


def test_prefix_trie(spark):
    rng = random.Random(4)
    # Made-up turns for the test: few different ones, so that beginnings are shared, also beyond one block of turns.
    turns = [("user", "hé"), ("assistant", "hé"), ("user", ""), ("", "ok\nthen"), ("us", "erhé")]
    start = [rng.choice(turns) for _ in range(21)]
    made = {c * 70_000 - 5: start[:rng.randint(0, 21)] + [rng.choice(turns) for _ in range(rng.choice([0, 0, 1, 3]))] for c in range(60)}
    made |= {7: [], 8: [], 9: start[:8], 10: start[:8], 11: start[:16]}
    rows = [(c, None if i == 0 else i, role or None, text or None, "x") for c, held in made.items() for i, (role, text) in enumerate(held)]
    table = spark.createDataFrame(rows + [(None, 1, "user", "lost", "x")], "conv_id long, turn int, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in [*made, None]], "conv_id long")
    trie = prefix_trie.prefix_trie(table, ids)
    assert trie.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert sorted((tuple(r) for r in trie.collect()), key=str) == plain_trie(made)
    spoken = {c: held for c, held in made.items() if held}
    assert sorted((tuple(r) for r in prefix_trie.prefix_trie(table.repartition(5)).collect()), key=str) == plain_trie(spoken)


def test_prefix_trie_of_silent_and_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_trie.prefix_trie(none).count() == 0
    silent = prefix_trie.prefix_trie(none, spark.createDataFrame([(3,), (1,), (3,)], "conv_id long"))
    assert [tuple(r) for r in silent.collect()] == plain_trie({1: [], 3: []})


# --- lexical search --------------------------------------------------------------

def plain_search(docs, queries, best=10):
    terms = [(doc, Counter(TERM.findall((text or "").translate(LOWER)))) for doc, text in docs]
    n, size = sum(bool(t) for _, t in terms), sum(sum(t.values()) for _, t in terms)
    held = Counter(term for _, t in terms for term in t)
    rows = []
    for query, text in set(queries):
        scores = []
        for doc, own in terms:
            length = 25 + 75 * sum(own.values()) * n // size if own else 0
            score = sum(times * math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1)))
                        * (1_000_000_000 * own[t] // (1000 * own[t] + 8 * length))
                        for t, times in Counter(TERM.findall((text or "").translate(LOWER))).items() if own[t])
            if score > 0:
                scores.append((-score, doc is None, doc or 0))
        rows += [(query, rank, None if missing else doc, -score) for rank, (score, missing, doc) in enumerate(sorted(scores)[:best], 1)]
    return sorted(rows, key=str)


@pytest.mark.parametrize("few, at_once", [(32, 2000), (1, 3)])
def test_search(spark, clashing_docs, no_docs, monkeypatch, few, at_once):
    monkeypatch.setattr(lexical_search, "FEW", few)
    monkeypatch.setattr(lexical_search, "QUERIES_AT_ONCE", at_once)
    docs = [(r.doc_id, r.text) for r in clashing_docs.collect()]
    queries = [(i, text) for i, (_, text) in enumerate(docs[::4])] + [(1, "ÄRGER über one"), (2, None), (3, ""), (4, "nowhere else"), (4, "nowhere else")]
    asked = spark.createDataFrame(queries, "query_id long, text string")
    found = lexical_search.search(clashing_docs, asked)
    assert found.columns == ["query_id", "rank", "doc_id", "score"]
    assert sorted((tuple(r) for r in found.collect()), key=str) == plain_search(docs, queries)
    assert lexical_search.search(no_docs, asked).count() == 0
    assert lexical_search.search(clashing_docs, asked.limit(0)).count() == 0
