"""Lexical search, source divergence and toxicity on made-up texts, against brute force and held-out labels."""

import collections
import math
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from pressmetrics.llm import divergence_audit, lexical_search, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, rank int"
A_TO_Z = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
ODD = [None, "", " .,\n", "É é 🙂 x", "İİ ß", "the " * 3000, "the", "the", "a\x00b"]


def made_up(n=400, seed=1):
    """Made-up texts whose words follow a steep distribution; a third come from one source."""
    r = random.Random(seed)
    words = ["".join(r.choice("abcdeÀÉ19") for _ in range(r.randint(1, 5))) for _ in range(300)]
    texts = [" ".join(words[int(300 * r.random() ** 3)] for _ in range(r.randint(0, 60))) for _ in range(n)] + ODD
    return [(i, t, r.choice(["en", "fr", None]), "hot" if i % 3 else r.choice(["a", "b", "É", "", None]), 7) for i, t in enumerate(texts)]


def terms(text, letters):
    return re.findall(letters, (text or "").translate(A_TO_Z))


def best_matches(docs, items, k):
    letters = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    counts = [(i, collections.Counter(terms(t, letters))) for i, t, *_ in docs]
    n, total = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    held = collections.Counter(t for _, c in counts for t in c)
    found = []
    for item, text in items:
        scores = []
        for doc, own in counts:
            against = 10 + 90 * own.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 8 * against))
                        for t in set(terms(text, letters)) if own[t])
            scores += [(-score, doc)] * (score > 0)
        found += [(item, place + 1, doc, -score) for place, (score, doc) in enumerate(sorted(scores)[:k])]
    return sorted(found)


@pytest.mark.parametrize("passes", [1, 3])
def test_search_equals_brute_force(frame, monkeypatch, passes):
    docs = made_up(900)
    items = [(i, t) for i, t, *_ in made_up(150, seed=1)] + [(5000, "unknown words only")]
    size = sum(len((t or "").encode()) for _, t in items)
    monkeypatch.setattr(lexical_search, "ITEM_BYTES", -(-size // passes))
    found = lexical_search.ranked_search(frame(docs, SCHEMA), frame(items, "item_id long, text string"), 5).collect()
    assert sorted(map(tuple, found)) == best_matches(docs, items, 5)


def test_search_leaves_out_pairs_that_cannot_win():
    r = np.random.default_rng(0)
    # Two kinds of documents without common terms; the items want the first kind.
    row = np.repeat(np.arange(4096), 8)
    term = r.integers(0, 50, len(row)) + 50 * (row % 2)
    key = np.unique(row * 100 + term)
    docs = lexical_search.Vectors(key // 100, key % 100, r.integers(1, 1000, len(key)), 4096, 100)
    items = lexical_search.ItemTree(np.arange(64), lexical_search.Vectors(
        np.repeat(np.arange(64), 5), (np.arange(320) * 7) % 50, np.full(320, 10), 64, 100), 3)
    met = []
    take = items.take
    items.take = lambda some, ids, added: (met.append(len(some) * len(ids)), take(some, ids, added))
    items.search(np.arange(4096), docs)
    assert 0 < sum(met) <= 0.55 * 64 * 4096
    table = np.zeros((4096, 100), np.int64)
    table[docs.row, docs.term] = docs.value
    wanted = np.zeros((64, 100), np.int64)
    wanted[items.weights.row, items.weights.term] = items.weights.value
    assert (np.sort(wanted @ table.T, axis=1)[:, :-4:-1] == items.score).all()


def test_search_in_empty_tables(frame):
    docs, items = frame(made_up(5), SCHEMA), frame([(1, "the"), (None, "the"), (2, None)], "item_id long, text string")
    assert lexical_search.ranked_search(docs.limit(0), items).count() == 0
    assert lexical_search.ranked_search(docs, items.limit(0)).count() == 0
    assert {r["item_id"] for r in lexical_search.ranked_search(docs, items).collect()} == {1}


def divergences(docs, top):
    counts, held = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for _, text, lang, source, _ in docs:
        own = terms(text, r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
        counts[lang or "", source or ""].update(own)
        held[lang or ""].update(set(own))
    found = []
    for lang in held:
        kept = [t for t, n in held[lang].items() if n >= 3]
        own = {s: {t: c[t] for t in kept} for (a, s), c in counts.items() if a == lang}
        own[None] = {t: sum(c[t] for c in own.values()) for t in kept}
        share = {s: {t: 1 + 10**9 * (n + 1) // (sum(c.values()) + len(kept)) for t, n in c.items()} for s, c in own.items()}
        for s in own.keys() - {None}:
            pairs = [(-sum((share[s][t] - share[o][t]) ** 2 // share[o][t] for t in kept), o) for o in own.keys() - {s, None}]
            leading = [(-((share[s][t] - share[None][t]) ** 2 // share[None][t]), t) for t in kept if own[s][t] and share[s][t] > share[None][t]]
            for part, values, most in (("pair", pairs, len(pairs)), ("term", leading, top)):
                ranked = sorted(values, key=lambda x: (x[0], x[1].encode()))[:most]
                found += [(lang, s, part, item, -value, place + 1) for place, (value, item) in enumerate(ranked)]
    return sorted(found)


@pytest.mark.parametrize(("shard", "sources"), [(200_000, 512), (50, 2)])
def test_divergence_equals_brute_force(frame, monkeypatch, shard, sources):
    docs = [*made_up(), (9000, "alone", "xx", "a", 1), (9001, None, "xx", "b", 1), (9001, None, "xx", "b", 1)]
    monkeypatch.setattr(divergence_audit, "SHARD", shard)
    monkeypatch.setattr(divergence_audit, "SOURCES", sources)
    found = divergence_audit.source_divergence(frame(docs, SCHEMA), top_terms=20).collect()
    assert sorted(map(tuple, found)) == divergences(docs, 20)
    assert divergence_audit.source_divergence(frame([], SCHEMA)).count() == 0


def test_shares_of_counts_beyond_products_of_64_bits():
    for count, total in [(9 * 10**12, 9 * 10**12 + 7), (0, 3), (4 * 10**14, 9 * 10**15)]:
        assert divergence_audit.shares(np.array([count]), np.array([total]))[0] == 1 + 10**9 * (count + 1) // total


def test_toxicity_of_unseen_documents(spark, frame):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")
    learn = F.crc32(F.col("doc_id").cast("string")) % 5 != 0
    machine = toxicity.fit_toxicity(docs, labels.where(learn))
    rows = toxicity.score_toxicity(docs.where(~learn).join(labels, "doc_id"), machine).collect()
    toxic, other = ([r["toxicity"] >= 0.5 for r in rows if r["toxic"] == kind] for kind in (1, 0))
    assert sum(toxic) > 0.85 * len(toxic) and sum(other) < 0.01 * len(other)
    odd = toxicity.score_toxicity(frame(list(enumerate([*ODD, "y" * 100_000])), "doc_id long, text string"), machine).collect()
    assert len(odd) == len(ODD) + 1 and all(0 <= r["toxicity"] < 0.5 for r in odd)


def test_toxicity_of_pairs_of_words_and_of_long_texts(frame):
    # Made-up words: only both together, near each other, make a text toxic.
    r = random.Random(2)
    words = ["".join(r.choice("abcdefgh") for _ in range(6)) for _ in range(300)]
    rows = []
    for i in range(1200):
        text = r.choices(words, k=r.randint(20, 200))
        text[len(text) // 2 : len(text) // 2] = ["zworm"] * (i % 4 in (1, 3)) + ["yfolk"] * (i % 4 in (2, 3))
        rows.append((i, " ".join(text), int(i % 4 == 3)))
    texts = frame(rows, "doc_id long, text string, toxic int")
    machine = toxicity.fit_toxicity(texts, texts.where("doc_id < 1000"))
    found = toxicity.score_toxicity(texts.where("doc_id >= 1000"), machine).collect()
    assert all((r["toxicity"] >= 0.5) == (r["toxic"] == 1) for r in found)
    filler = " ".join(r.choices(words, k=60_000))
    long_texts = [(1, f"{filler} zworm yfolk {filler}"), (2, f"{filler} zworm {filler} yfolk")]
    scores = {r["doc_id"]: r["toxicity"] for r in toxicity.score_toxicity(frame(long_texts, "doc_id long, text string"), machine).collect()}
    assert scores[1] >= 0.5 > scores[2]


def test_toxicity_without_labels(frame):
    none = frame([], "doc_id long, text string, toxic int")
    machine = toxicity.fit_toxicity(none, none)
    assert toxicity.score_toxicity(none, machine).count() == 0
    assert 0 <= toxicity.score_toxicity(frame([(1, "a")], "doc_id long, text string"), machine).first()["toxicity"] < 0.5
