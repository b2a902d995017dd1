"""Language identification in two steps: first the family, then the language within it.

Texts are vectors of hashed letter trigrams.  Linear support vector machines, one for each
two families, vote on the family; those for each two languages of that family, trained on
their texts alone, decide between close relatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressmetrics.llm.shingles import in_small_batches, text_slices
from pressmetrics.session import cut_lineage

FEATURES = 4096
SAMPLE = 2000   # texts to learn from, over all languages
EXCERPT = 80    # bytes of the short excerpts that are learned beside the whole texts
UNDETERMINED = "und"

# Language codes by family; a language that isn't listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "nb", "nn", "is", "af", "lb"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl", "oc"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "sl", "hr", "sr", "bs", "bg", "mk"),
    "indo-aryan": ("hi", "bn", "mr", "gu", "pa", "ur", "ne", "as", "or"),
    "dravidian": ("ta", "te", "kn", "ml"),
    "turkic": ("tr", "az", "kk", "uz", "ky", "tk"),
    "uralic": ("fi", "et", "hu"),
    "baltic": ("lt", "lv"),
    "semitic": ("ar", "he", "am", "mt"),
    "celtic": ("ga", "cy", "gd", "br"),
}

# Letters keep their code, A-Z as a-z; all else is a gap.  Bytes beyond ASCII belong to letters.
_CLASS = np.zeros(256, np.int64)
_CLASS[97:123] = np.arange(1, 27)
_CLASS[65:91] = np.arange(1, 27)
_CLASS[128:] = np.arange(27, 155)


def family_of(language: str) -> str:
    return next((family for family, members in FAMILIES.items() if language in members), language)


def trigram_vectors(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Unit vectors of the square roots of trigram counts, one for each of the concatenated texts."""
    n = len(starts) - 1
    code = _CLASS[data]
    if len(code) > 2:
        trigram = ((code[:-2] * 155 + code[1:-1]) * 155 + code[2:]) * 2654435761 % (1 << 32) >> 20
        owner = np.repeat(np.arange(n), np.diff(starts))[:-2]
        inside = (starts[owner + 1] - np.arange(len(trigram)) >= 3) & ((code[:-2] > 0) | (code[1:-1] > 0))
        counts = np.bincount(owner[inside] * FEATURES + trigram[inside], minlength=n * FEATURES)
    else:
        counts = np.zeros(n * FEATURES)
    vectors = np.sqrt(counts.reshape(n, FEATURES)).astype(np.float32)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def linear_svm(x: np.ndarray, rows: np.ndarray, positive: np.ndarray, cost: float = 10.0, rounds: int = 15) -> np.ndarray:
    """Weights, the last one being the offset, by dual coordinate descent on the hinge loss.

    Learns from some ``rows`` of ``x``, which are unit vectors; ``x`` isn't copied.
    """
    sign, share = np.where(positive, 1.0, -1.0), np.zeros(len(rows))
    weights, offset = np.zeros(x.shape[1], np.float32), 0.0
    random = np.random.default_rng(3)
    for _ in range(rounds):
        for i in random.permutation(len(rows)):
            row = x[rows[i]].astype(np.float32)
            new = min(max(share[i] - (sign[i] * (float(row @ weights) + offset) - 1) / 2, 0.0), cost)
            if new != share[i]:
                step = (new - share[i]) * sign[i]
                weights += np.float32(step) * row
                offset += step
                share[i] = new
    return np.append(weights, np.float32(offset))


class PairwiseSvm:
    """One machine for each two classes; the class with most wins is chosen."""

    def __init__(self, x: np.ndarray, rows: np.ndarray, labels: np.ndarray):
        self.classes = sorted(set(labels[rows].tolist()))
        self.pairs = list(combinations(range(len(self.classes)), 2))
        weights = []
        for a, b in self.pairs:
            some = rows[np.isin(labels[rows], [self.classes[a], self.classes[b]])]
            weights.append(linear_svm(x, some, labels[some] == self.classes[a]))
        self.weights = np.array(weights, np.float32).reshape(len(self.pairs), x.shape[1] + 1)

    def choose(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the chosen classes, and how sure the closest decision for each was, from 0 to 1."""
        margins = x @ self.weights[:, :-1].T + self.weights[:, -1]
        sure = 1 / (1 + np.exp(-3 * np.clip(margins, -20, 20)))
        wins = np.zeros((len(x), len(self.classes)))
        least = np.ones((len(x), len(self.classes)))
        for k, (a, b) in enumerate(self.pairs):
            for own, p in ((a, sure[:, k]), (b, 1 - sure[:, k])):
                wins[:, own] += p > 0.5
                least[:, own] = np.minimum(least[:, own], p)
        best = np.argmax(wins + least / 2, axis=1)
        return best, least[np.arange(len(x)), best]


class LanguageModel:
    """A machine for families, and one for the languages of each family."""

    def __init__(self, x: np.ndarray, languages: np.ndarray):
        families = np.array([family_of(x) for x in languages.tolist()])
        self.families = PairwiseSvm(x, np.arange(len(x)), families)
        self.within = {f: PairwiseSvm(x, np.flatnonzero(families == f), languages) for f in self.families.classes}

    def predict(self, x: np.ndarray) -> tuple[list[str], np.ndarray]:
        family, sure = self.families.choose(x)
        names, score = np.full(len(x), "", object), sure.copy()
        for number, name in enumerate(self.families.classes):
            own = family == number
            if own.any():
                language, within = self.within[name].choose(x[own])
                names[own] = np.array(self.within[name].classes, object)[language]
                score[own] *= within
        return names.tolist(), score


def fit_language_model(docs: DataFrame, sample: int = SAMPLE) -> LanguageModel | None:
    """Learn from about ``sample`` texts with a non-null ``lang``, equally many of each language.

    Rows are chosen by a hash of their doc_id; each gives its whole text and a short excerpt.
    Only their vectors reach the driver.  Without labelled texts the result is None.
    """
    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, starts in text_slices(batch.column("text")):
                length = np.diff(starts)
                begin = starts[:-1] + np.maximum(0, length - EXCERPT) // 2
                parts = [data[b : b + min(n, EXCERPT)] for b, n in zip(begin, length, strict=True)]
                excerpts = trigram_vectors(np.concatenate(parts), np.concatenate([[0], np.cumsum([len(x) for x in parts])]))
                for made in (trigram_vectors(data, starts), excerpts):
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("lang").slice(first, end - first), pa.array([v.tobytes() for v in made.astype(np.float16)], pa.binary())],
                        names=["lang", "vector"])

    labelled = docs.where("lang is not null and text is not null").select("doc_id", "lang", F.col("text").cast("string").alias("text"))
    # One row per language; with more languages than samples, the rarest aren't learned.
    counts = cut_lineage(labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(sample))
    each = F.broadcast(counts.select("lang", (F.lit(sample / max(1, counts.count())) / F.col("count")).alias("share")))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    chosen = labelled.join(each, "lang").where(place < F.col("share"))
    rows = in_small_batches(chosen.select("lang", "text")).mapInArrow(vectors, "lang string, vector binary").toArrow()
    if not rows.num_rows:
        return None
    rows = rows.sort_by([("lang", "ascending"), ("vector", "ascending")])  # the same model whatever the order of tasks
    x = np.frombuffer(b"".join(rows.column("vector").to_pylist()), np.float16).reshape(-1, FEATURES)
    return LanguageModel(x, np.array(rows.column("lang").to_pylist(), object))


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """The columns of ``docs`` with ``lang_pred`` and ``score`` (0 to 1) from the whole ``text``.

    A text that is null or has no letter is ``und`` with the score 0, as is every text
    without a model.  Only the text decides.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    letter = regex.compile(r"\p{L}")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], []
            for first, end, data, starts in text_slices(batch.column("text")):
                found, sure = [UNDETERMINED] * (end - first), np.zeros(end - first)
                if shared.value is not None:
                    found, sure = shared.value.predict(trigram_vectors(data, starts))
                latin = np.concatenate([[0], np.cumsum((_CLASS[data] > 0) & (data < 128))])
                for i in np.flatnonzero(latin[starts[1:]] == latin[starts[:-1]]):
                    if not letter.search(data[starts[i] : starts[i + 1]].tobytes().decode()):
                        found[i], sure[i] = UNDETERMINED, 0.0
                names += found
                scores.append(sure)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(np.concatenate(scores) if scores else [], pa.float64())],
                names=[*batch.schema.names, "lang_pred", "score"])

    kept = docs.drop("lang_pred", "score").withColumn("text", F.col("text").cast("string"))
    schema = kept.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return in_small_batches(kept).mapInArrow(predict, schema)


def kept_for_learning(doc_id: Column) -> Column:
    """False for the quarter of documents that stay out of all learning, for measuring."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(4)) != 2
