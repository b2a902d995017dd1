"""Toxicity of whole texts from a factorization machine over hashed terms.

Every word has a weight, and every two words near each other one more: the product of their
short vectors.  So an insult next to the mention of a group can count for more than both do
alone.  Each word stands for itself and for its beginnings, because insults are inflected.
The machine sees a text in overlapping windows, and the most toxic one decides, wherever it
stands and however long the text is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressmetrics.llm.shingles import in_small_batches, mix, text_slices

SAMPLE = 2500           # labelled texts of each kind to learn from
SAMPLE_BYTES = 1 << 25  # of these texts together, for each kind; longer texts on average mean fewer of them
BEGINNINGS = (4, 5, 6)  # bytes of a word that count as a term, too
HALF = 24               # words between the starts of two windows; a window has twice as many
FACTORS = 6
FEW = 8                 # known terms up to which their products count in full; with more, all count less
BATCH, BATCHES = 64, 400
LEANING = 12.0          # least log-likelihood ratio of known terms between toxic and other texts

_TERMS = 1 + len(BEGINNINGS)
_CODES = np.random.default_rng(17).integers(1, 1 << 63, 256, dtype=np.uint64)
_CODES[65:91] = _CODES[97:123]
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def word_terms(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each word of the concatenated texts and of its beginnings, and the words before each text.

    A word is a run of letters and bytes beyond ASCII; A-Z count as a-z.
    """
    inside = _LETTER[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = starts[:-1][starts[:-1] < len(data)]
    begins[edges] = inside[edges]
    first = np.flatnonzero(begins)
    before = np.searchsorted(first, starts)
    if not len(first):
        return np.zeros((0, _TERMS), np.uint64), before
    place = np.arange(len(data)) - first[np.maximum(np.cumsum(begins) - 1, 0)]
    coded = np.where(inside, mix(_CODES[data] + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), np.uint64(0))
    coded[: first[0]] = 0
    parts = [np.add.reduceat(coded if n is None else np.where(place < n, coded, np.uint64(0)), first) for n in (None, *BEGINNINGS)]
    return mix(np.stack(parts, axis=1) + np.arange(_TERMS, dtype=np.uint64)), before


class FactorizationMachine:
    """Known terms, and for each its weight and its vector; the first row is that of unknown terms."""

    def __init__(self, known: np.ndarray, seed: int = 5):
        self.known = known
        self.weight = np.zeros(len(known) + 1, np.float32)
        self.factor = np.random.default_rng(seed).normal(0, 0.02, (len(known) + 1, FACTORS)).astype(np.float32)
        self.factor[0] = 0
        self.bias = -1.0

    def rows(self, terms: np.ndarray) -> np.ndarray:
        if not len(self.known):
            return np.zeros(terms.shape, np.int64)
        place = np.minimum(np.searchsorted(self.known, terms), len(self.known) - 1)
        return np.where(self.known[place] == terms, place + 1, 0)

    def windows(self, rows: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The logit of each window, each text's first window, and each window's first word.

        Texts without words have one empty window.  Weights, vectors, their squares and
        the number of known terms add up over words, so each half window is summed once.
        """
        words = np.diff(before)
        halves = np.maximum(1, -(-words // HALF))
        at = np.concatenate([[0], np.cumsum(halves)])
        text = np.repeat(np.arange(len(words)), halves)
        start = before[text] + (np.arange(at[-1]) - at[text]) * HALF
        end = np.minimum(start + HALF, before[text + 1])
        sums = np.zeros((at[-1], FACTORS + 3), np.float32)
        filled = np.flatnonzero(end > start)
        for some in np.split(filled, range(1024, len(filled), 1024)):
            if len(some):
                own = rows[start[some[0]] : end[some[-1]]]
                factor = self.factor[own]
                each = np.column_stack([self.weight[own].sum(axis=1), (factor**2).sum(axis=(1, 2)), (own > 0).sum(axis=1), factor.sum(axis=1)])
                sums[some] = np.add.reduceat(each, start[some] - start[some[0]], axis=0)
        both = sums.copy()
        both[:-1] += np.where((text[1:] == text[:-1])[:, None], sums[1:], np.float32(0))
        products = ((both[:, 3:] ** 2).sum(axis=1) - both[:, 1]) / 2
        return self.bias + both[:, 0] + products * FEW / np.maximum(FEW, both[:, 2]), at[:-1], start

    def scores(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The probability that each of the concatenated texts is toxic."""
        terms, before = word_terms(data, starts)
        logit, first, _ = self.windows(self.rows(terms), before)
        return 1 / (1 + np.exp(-np.clip(np.maximum.reduceat(logit, first).astype(float), -30, 30)))

    def fit(self, rows: np.ndarray, before: np.ndarray, labels: np.ndarray, rate: float = 0.5, shrink: float = 1e-3) -> FactorizationMachine:
        """Gradient steps on the log loss of random batches, through each text's most toxic window."""
        random = np.random.default_rng(1)
        for step in range(BATCHES):
            some = random.integers(0, len(labels), BATCH)
            own = np.concatenate([rows[before[i] : before[i + 1]] for i in some])
            ends = np.concatenate([[0], np.cumsum(before[some + 1] - before[some])])
            logit, first, start = self.windows(own, ends)
            which = np.array([a + x.argmax() for a, x in zip(first, np.split(logit, first[1:]), strict=True)])
            error = 1 / (1 + np.exp(-np.clip(logit[which], -30, 30))) - labels[some]
            slow = rate * (1 - step / BATCHES)
            self.bias -= slow * float(error.mean())
            for i, window in enumerate(which):
                seen = own[start[window] : min(start[window] + 2 * HALF, ends[i + 1])].ravel()
                seen = seen[seen > 0]
                part = FEW / max(FEW, len(seen))  # so that a window's logit moves by a bounded amount
                own_step = slow / FEW * part
                factor = self.factor[seen]
                np.add.at(self.weight, seen, -own_step * (error[i] + shrink * self.weight[seen]))
                np.add.at(self.factor, seen, -own_step * (error[i] * part * (factor.sum(axis=0) - factor) + shrink * factor))
        return self


def leaning_terms(terms: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """The terms whose share of texts clearly differs between toxic and other texts, sorted."""
    own = [np.unique(x) for x in terms]
    known, place, texts = np.unique(np.concatenate(own), return_inverse=True, return_counts=True)
    toxic = np.bincount(place, np.repeat(labels, [len(x) for x in own]), len(known))
    ratio = np.zeros(len(known))
    for kind, held in ((labels.sum(), toxic), (len(labels) - labels.sum(), texts - toxic)):
        for seen, expected in ((held, texts * kind / len(labels)), (kind - held, (len(labels) - texts) * kind / len(labels))):
            ratio += 2 * seen * np.log(np.maximum(seen, 1e-9) / np.maximum(expected, 1e-9))
    return known[ratio >= LEANING]


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> FactorizationMachine:
    """Learn from about ``sample`` toxic and as many other texts of ``docs`` (``doc_id``, ``text``).

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).  Its rows are chosen by a hash of their doc_id
    before they meet the texts, so no other text is moved.  The chosen texts reach the driver
    whole; there are fewer if those of a kind would hold more than about SAMPLE_BYTES.  Rows without
    an id, text or label are left out; without any row, every text gets the same score.
    """
    place = F.pmod(F.xxhash64("doc_id", F.lit(2)), F.lit(1_000_000))
    usable = labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    share = F.lit(0.0)
    for kind, n in usable.groupBy("toxic").count().collect():
        share = F.when(F.col("toxic") == kind, sample / n).otherwise(share)
    chosen = usable.withColumn("part", place / (share * 1_000_000)).where("part < 1")
    # The ids are at most about twice the sample, so they are sent to the texts.
    found = docs.where("text is not null").selectExpr("doc_id", "cast(cast(text as string) as binary) text").join(F.broadcast(chosen), "doc_id")
    sizes = dict(found.groupBy("toxic").agg(F.sum(F.octet_length("text").cast("long"))).collect())
    fits = min([1.0, *(SAMPLE_BYTES / max(1, n) for n in sizes.values())])
    rows = in_small_batches(found.where(F.col("part") < fits)).toArrow().sort_by("doc_id")
    if not rows.num_rows:
        return FactorizationMachine(np.zeros(0, np.uint64))
    terms, before = [], [np.zeros(1, np.int64)]
    for text in rows.column("text"):
        data = np.frombuffer(text.as_buffer(), np.uint8)
        found, ends = word_terms(data, np.array([0, len(data)]))
        terms.append(found)
        before.append(before[-1][-1:] + ends[-1])
    labels = rows.column("toxic").to_numpy()
    machine = FactorizationMachine(leaning_terms(terms, labels))
    return machine.fit(machine.rows(np.concatenate(terms)), np.concatenate(before), labels)


def score_toxicity(docs: DataFrame, machine: FactorizationMachine) -> DataFrame:
    """The columns of ``docs`` with ``toxicity``, the probability that the whole ``text`` is toxic.

    Null and empty texts are scored like a text of unknown words.  Only the text decides.
    """
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [shared.value.scores(data, starts) for _, _, data, starts in text_slices(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(made) if made else [], pa.float64())],
                                             names=[*batch.schema.names, "toxicity"])

    kept = docs.drop("toxicity").withColumn("text", F.col("text").cast("string"))
    return in_small_batches(kept).mapInArrow(score, kept.withColumn("toxicity", F.lit(0.0)).schema)
