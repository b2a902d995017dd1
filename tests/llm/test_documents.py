"""Document operators on small made-up texts, with nulls, ties, empty and repeated rows."""

import itertools
import os
import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from pressmetrics.llm import byte_bpe, language_id, license_scan, ngram_join, quality_classifier, source_mixing
from pressmetrics.llm.components import connected_components
from pressmetrics.llm.hilbert_sharding import hilbert_index, hilbert_shards

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed, n):
    r = random.Random(seed)
    return ["".join(r.choice("abcdefgh") for _ in range(r.randint(2, 7))) for _ in range(n)]


def made_up():
    texts = [" ".join(words(i, 5 + 9 * i)) for i in range(30)]
    for i in (12, 20, 28):  # copies with ever more words changed
        for changed in (0, 1, 2, 4, 8):
            own = words(i, 5 + 9 * i)
            own[:: max(1, len(own) // changed) if changed else len(own) + 1] = ["X"] * len(own[:: max(1, len(own) // changed) if changed else len(own) + 1])
            texts.append(" ".join(own))
    texts += [None, "", " \t ", "one", "ONE", "one two three four", "a b c d e", "A b c d  e\n"]
    return [(i, t, "en", f"s{i % 3}" if i % 7 else None, 1) for i, t in enumerate(texts)]


def shingles(text):
    own = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set()


def test_near_duplicates_equal_all_pairs(frame):
    rows = made_up()
    sets = {r[0]: shingles(r[1]) for r in rows}
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    found = ngram_join.near_duplicate_groups(frame(rows, SCHEMA).withColumn("rep", F.lit(1))).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == group
    assert {r["doc_id"]: r["n_shingles"] for r in found} == {i: len(s) for i, s in sets.items()}
    assert ngram_join.near_duplicate_groups(frame([], SCHEMA)).count() == 0


def test_sets_at_the_threshold_share_a_signature_and_unrelated_ones_do_not():
    random, starts = np.random.default_rng(6), ngram_join.band_starts(75)

    def some(n):
        return random.integers(0, 1 << 63, n, dtype=np.uint64)

    for size in range(1, 121):
        for own in {0, size // 8, size // 4}:
            other = (4 * (size - own) - 3 * size) // 3  # as many as the threshold allows
            for _ in range(10 if own + other else 0):
                common = some(size - own)
                a, b = (ngram_join.signatures(np.concatenate([common, some(n)]), starts, 75) for n in (own, other))
                assert len(np.intersect1d(a, b)), (size, own, other)
        unrelated = np.concatenate([np.unique(ngram_join.signatures(some(size), starts, 75)) for _ in range(20)])
        assert len(np.unique(unrelated)) == len(unrelated)


def test_components_of_chains_and_stars(frame):
    edges = [(i, i + 1) for i in range(50)] + [(200, i) for i in range(100, 150)] + [(7, 7), (None, 3), (300, 301), (301, 300)]
    found = {r["id"]: r["component_id"] for r in connected_components(frame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(51)} | {i: 100 for i in (*range(100, 150), 200)} | {300: 300, 301: 300}


def test_encoding_equals_the_public_library_and_round_trips(frame):
    ranks = byte_bpe.load_ranks()
    public = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    r = random.Random(4)
    texts = ["".join(r.choice(["ab", "the", " ", "\n", "é", "🙂", "1", "'s", "<|endoftext|>"]) for _ in range(n)) for n in range(60)]
    texts += ["x" * 5000, "ab" * 3000, None, "", "ة فت"]
    docs = frame(list(enumerate(texts)), "doc_id long, text string")
    rows = byte_bpe.encode_and_decode(docs, ranks).collect()
    assert sorted(rows) == sorted(byte_bpe.decode_ids(byte_bpe.encode_texts(docs, ranks), ranks).collect())
    for row in rows:
        text = texts[row["doc_id"]] or ""
        assert row["ids"] == public.encode_ordinary(text) and bytes(row["decoded"]) == text.encode()
    assert len(rows) == len(texts)


def test_mix_meets_targets_and_repeats(frame):
    rows = [(i, " ".join(["w"] * (1 + i % 40)), "en", None if i % 5 == 0 else f"s{i % 5}", 1) for i in range(3000)]
    docs = frame(rows, SCHEMA)
    mix = source_mixing.mix_sources(docs).collect()
    again = source_mixing.mix_sources(docs.repartition(7)).collect()
    assert {(r["doc_id"], r["copies"]) for r in mix} == {(r["doc_id"], r["copies"]) for r in again}
    by_source = {}
    for r in mix:
        by_source.setdefault(r["source"], []).append(r)
        assert 0 <= r["copies"] <= 2
    total = sum(r["size"] for r in mix)
    assert abs(sum(own[0]["target"] for own in by_source.values()) - 1.5 * total) < 1e-6 * total
    for own in by_source.values():
        assert abs(sum(r["copies"] * r["size"] for r in own) - own[0]["target"]) <= 40
    assert source_mixing.mix_sources(frame([], SCHEMA)).count() == 0


def test_hilbert_curve_visits_neighbours(frame):
    cells = frame(list(itertools.product(range(8), repeat=3)), "x int, y int, z int")
    places = sorted(cells.withColumn("h", hilbert_index([F.col("x"), F.col("y"), F.col("z")], 3)).collect(), key=lambda r: r["h"])
    assert [r["h"] for r in places] == list(range(512))
    assert all(sum(abs(a - b) for a, b in zip(p[:3], q[:3])) == 1 for p, q in zip(places, places[1:]))


def test_shards_are_even_and_gapless(frame):
    rows = made_up()
    rows += rows[:5]
    shards = {}
    for r in hilbert_shards(frame(rows, SCHEMA), ["source", "lang", "n_bytes"], shards=4).collect():
        shards.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in shards.values())
    assert sorted(shards) == [0, 1, 2, 3] and max(map(len, shards.values())) - min(map(len, shards.values())) <= 1
    assert hilbert_shards(frame([], SCHEMA), ["source"]).count() == 0


def test_shards_tell_strings_with_a_common_start_apart(frame):
    sources = ["www.example.com", "www.example.net", "www.example.org", "www.example.edu"]
    rows = [(i, "a" * (i % 7), "en", sources[i % 4], 1) for i in range(400)]
    placed = hilbert_shards(frame(rows, SCHEMA), ["source"], shards=4).collect()
    assert {(r["shard"], r["doc_id"] % 4) for r in placed} == {(0, 0), (1, 3), (2, 1), (3, 2)}


def test_license_places_and_labels(frame):
    texts = ["All rights reserved. all RIGHTS\nreserved", "rights all reserved", "Licensed under the Apache License, Version 2.0.",
             "cc-by and CC BY 4.0", None, "", "x " * 500 + "GNU General Public License", "of the and under version license 2"]
    rows = {r["doc_id"]: r for r in license_scan.scan_licenses(frame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert rows[0]["places"] == [0, 3] and rows[0]["labels"] == ["reserved"] and rows[0]["score"] == 1
    assert rows[2]["labels"] == ["apache"] and rows[2]["phrase_labels"] == []
    assert rows[3]["places"] == [0, 3] and rows[6]["places"] == [501]
    assert all(rows[i]["labels"] == [] and rows[i]["score"] == 0 for i in (1, 4, 5, 7))


@pytest.fixture(scope="module")
def tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    return spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")


def test_language_of_unseen_documents(tables, frame):
    docs, _ = tables
    learn = language_id.kept_for_learning(F.col("doc_id"))
    model = language_id.fit_language_model(docs.where(learn))
    rows = language_id.identify_languages(docs.where(~learn), model).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in rows) > 0.97 * len(rows)
    odd = language_id.identify_languages(frame([(1, None), (2, ""), (3, "12 ©"), (4, "the")], "doc_id long, text string"), model).collect()
    assert [r["lang_pred"] == "und" for r in odd] == [True, True, True, False]


def test_quality_of_unseen_documents(tables, frame):
    docs, labels = tables
    learn = language_id.kept_for_learning(F.col("doc_id"))
    network = quality_classifier.fit_quality(docs.where(learn).join(labels, "doc_id"))
    rows = quality_classifier.score_quality(docs.where(~learn).join(labels, "doc_id"), network).collect()
    good, bad = ([r["quality_score"] for r in rows if r["quality"] == q] for q in (1, 0))
    assert sum(g > b for g in good for b in bad) > 0.85 * len(good) * len(bad)
    odd = quality_classifier.score_quality(frame([(1, None), (2, ""), (3, "y" * 100_000)], "doc_id long, text string"), network).collect()
    assert all(0 <= r["quality_score"] <= 1 for r in odd)
    # The neighbours of a text don't change its score.
    alone = quality_classifier.score_quality(docs.where("doc_id = 5"), network).first()["quality_score"]
    among = quality_classifier.score_quality(docs, network).where("doc_id = 5").first()["quality_score"]
    assert abs(alone - among) < 1e-5


def test_quality_learns_from_every_part_of_long_texts(frame):
    # Made-up texts of 3,000 bytes; the bad ones differ by one short passage near their start.
    drawn = np.random.default_rng(3)
    words = np.array(["paper", "morning", "city", "reader", "edition", "press", "letter", "column"])
    rows = []
    for i in range(200):
        text = " ".join(drawn.choice(words, 600))[:3000]
        rows.append((i, text[:300] + ("#=%$" * 50 if i % 2 else text[300:500]) + text[500:], 1 - i % 2))
    texts = frame(rows, "doc_id long, text string, quality int")
    network = quality_classifier.fit_quality(texts.where("doc_id < 150"))
    found = quality_classifier.score_quality(texts.where("doc_id >= 150"), network).collect()
    assert all((r["quality_score"] > 0.5) == (r["quality"] == 1) for r in found)


def test_pipeline_stages_keep_the_columns(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{source}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, source)
        assert kept.columns == docs.columns
        assert 0 < kept.select("doc_id").distinct().count() <= docs.count()
        assert stage(spark, docs.limit(0), source).count() == 0
    coded = corpus_pipeline.encode(spark, docs.where("text is not null"), source).join(docs.select("doc_id", F.col("text").alias("own")), "doc_id")
    assert coded.where("text <> own").count() == 0
