"""Vector search and vector deduplication against brute force."""

import time

import numpy as np
import pytest

from pressmetrics.llm.embedding_dedup import ProductCode, most_apart, near_duplicate_vectors
from pressmetrics.llm.vector_search import SortedLists, top_k_search

SCHEMA = "vec_id long, embedding array<float>, label int"
ODD = [(900, None, 1), (901, [], 1), (902, [float("nan")] * 16, 1), (903, [1.0, None] * 8, 1),
       (904, [float("inf")] * 16, 1), (905, [0.0] * 16, 1), (906, [0.5, 0.5], 1)]


def made_up(n=400, copies=60):
    random = np.random.default_rng(2)
    x = random.standard_normal((n, 16))
    x[:copies] = x[0] + 0.02 * random.standard_normal((copies, 16))
    x[copies : copies + 20] = x[copies]
    return (x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.float32)


def test_search_equals_brute_force(frame):
    x = made_up()
    vectors = frame([(i, v.tolist(), 0) for i, v in enumerate(x)] + ODD, SCHEMA)
    found = top_k_search(vectors, vectors.where("vec_id % 40 = 0 or vec_id > 900"), 5).collect()
    scaled = np.floor(x.astype(float) * 1024).astype(int)
    for query in range(0, 400, 40):
        scores = scaled @ scaled[query]
        best = sorted((-s, i) for i, s in enumerate(scores.tolist() + [0]) if i != query)[:5]
        own = sorted((r["rank"], -r["score"], r["vec_id"]) for r in found if r["query_id"] == query)
        assert [r[1:] for r in own] == best
    # The zero vector meets all of its length; the short one has no partner.
    assert len([r for r in found if r["query_id"] == 905]) == 5
    assert not [r for r in found if r["query_id"] in (900, 901, 902, 903, 904, 906)]


def test_links_equal_brute_force(frame):
    x = made_up()
    rows = {r["vec_id"]: r for r in near_duplicate_vectors(frame([(i, v.tolist(), 0) for i, v in enumerate(x)] + ODD, SCHEMA)).collect()}
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    found = np.array([rows[i]["n_links"] for i in range(400)])
    assert (found <= links).all() and found.sum() >= 0.99 * links.sum()
    assert {rows[i]["component_id"] for i in range(60)} == {0}
    assert all(rows[i]["n_links"] == 0 and rows[i]["kept"] for i, _, _ in ODD)


def at_threshold(pairs, length, used):
    """Pairs of unit vectors at cosine 0.95 that are zero after the first ``used`` dimensions."""
    random = np.random.default_rng(4)
    x, y = random.standard_normal((2, pairs, length)) * (np.arange(length) < used)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    y -= (x * y).sum(axis=1, keepdims=True) * x
    y /= np.linalg.norm(y, axis=1, keepdims=True)
    return x, 0.95 * x + (1 - 0.95**2) ** 0.5 * y


@pytest.mark.parametrize("vectors", [20_000, 1_000_000, 10_000_000])
@pytest.mark.parametrize(("length", "used"), [(16, 16), (16, 8), (64, 64), (64, 32), (256, 256)])
def test_pairs_at_the_threshold_share_filters_in_tables_of_any_size(length, used, vectors):
    code = ProductCode(length, vectors)
    shared = np.array([len(np.intersect1d(code.passed(x), code.passed(y))) for x, y in zip(*at_threshold(400, length, used), strict=True)])
    assert 16 < shared.mean() < 25
    assert (shared == 0).mean() <= 0.01


def test_links_of_vectors_that_are_zero_in_one_half(frame):
    x, y = at_threshold(1500, 32, 16)
    y += 0.01 * x  # just above the threshold
    both = np.concatenate([x, y])
    rows = near_duplicate_vectors(frame([(i, v.tolist(), 0) for i, v in enumerate(both)], SCHEMA)).collect()
    unit = both / np.linalg.norm(both, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum() - len(unit)
    assert 0.99 * links <= sum(r["n_links"] for r in rows) <= links


def test_small_tables_pass_through_filters_too():
    x = made_up()
    code = ProductCode(16, len(x))
    passed = [code.passed(v) for v in x.astype(float)]
    together = np.unique(np.concatenate(passed), return_counts=True)[1]
    assert min(map(len, passed)) > 0 and together.mean() < len(x) / 3


@pytest.mark.parametrize("length", [2, 16, 64])
def test_sketches_of_vectors_at_the_threshold_are_alike(length):
    x, y = at_threshold(20_000, length, length)
    signs = ProductCode(length, 1000).signs
    assert ((x @ signs.T > 0) != (y @ signs.T > 0)).sum(axis=1).max() <= most_apart(0.95) < 45


def test_empty_tables(frame):
    empty = frame([], SCHEMA)
    assert top_k_search(empty, empty).count() == 0
    assert near_duplicate_vectors(empty).count() == 0


@pytest.mark.parametrize("scale", [1, 1 << 22])
def test_lists_answer_many_queries_at_once(scale):
    """Few vectors stand out, so most queries stop early; equal scores and huge components are exact, too."""
    random = np.random.default_rng(5)
    vectors = random.integers(-9, 10, (6000, 3)) * scale
    vectors[:40] *= 50
    ids = random.permutation(6000)
    lists, asked = SortedLists(ids, vectors), np.sort(random.choice(ids, 300, replace=False))
    queries = vectors[np.argsort(ids)[asked]]
    query, vec_id, score = lists.best(asked, queries, 10)
    for i in range(300):
        scores = vectors @ queries[i]
        order = [j for j in np.lexsort((ids, -scores)) if ids[j] != asked[i]][:10]
        assert vec_id[query == i].tolist() == ids[order].tolist() and score[query == i].tolist() == scores[order].tolist()


def test_a_block_answers_thousands_of_queries_in_seconds():
    """Vectors without structure are the hard case: no bound stops the reading."""
    random = np.random.default_rng(6)
    vectors = random.integers(-400, 400, (20_000, 64))
    began = time.process_time()
    query, _, _ = SortedLists(np.arange(20_000), vectors).best(np.arange(2000), vectors[:2000], 10)
    assert len(query) == 20_000 and time.process_time() - began < 20
