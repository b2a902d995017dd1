"""Document quality from a small byte-level convolutional network in numpy.

Learned filters slide over the bytes of the whole text.  Their mean responses in overlapping
chunks are the chunk's features; the strongest response of any chunk counts for the
document, and a logistic unit combines them into one probability.  So a bad passage shows
wherever it stands, in a text of any length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressmetrics.llm.shingles import in_small_batches, text_slices

SAMPLE = 3000      # labelled texts to learn from
SAMPLE_BYTES = 1 << 26  # of these texts together; longer texts on average mean fewer of them
CHUNK = 256        # bytes of a chunk; the next one starts at its middle
WIDTH, STEP = 8, 2  # bytes that a filter sees, and bytes between its places
CODE, FILTERS = 8, 24
BATCH, BATCHES = 32, 400

_HALF = CHUNK // 2


class ByteNetwork:
    """Byte codes, filters and the weights of their strongest responses."""

    def __init__(self, seed: int = 7):
        random = np.random.default_rng(seed)
        self.weights = {
            "codes": random.normal(0, 1, (256, CODE)).astype(np.float32),
            "filters": random.normal(0, (WIDTH * CODE) ** -0.5, (WIDTH * CODE, FILTERS)).astype(np.float32),
            "offsets": np.zeros(FILTERS, np.float32),
            "output": random.normal(0, 0.3, FILTERS).astype(np.float32),
            "bias": np.ones(1, np.float32),
        }

    def windows(self, data: np.ndarray) -> np.ndarray:
        """The codes that each place of the filters covers, a row each; the last places see zeros."""
        coded = self.weights["codes"][np.concatenate([data, np.zeros(WIDTH - STEP, np.uint8)])]
        return np.lib.stride_tricks.sliding_window_view(coded.ravel(), WIDTH * CODE)[:: STEP * CODE]

    def responses(self, data: np.ndarray) -> np.ndarray:
        """Mean responses in each half chunk; the data are whole half chunks."""
        made = []
        for at in range(0, len(data), 1 << 16):
            part = data[at : at + (1 << 16) + WIDTH - STEP]
            rows = self.windows(part)[: min(1 << 16, len(data) - at) // STEP]
            found = np.maximum(rows @ self.weights["filters"] + self.weights["offsets"], 0)
            made.append(found.reshape(-1, _HALF // STEP, FILTERS).mean(axis=1))
        return np.concatenate(made)

    def probability(self, strongest: np.ndarray) -> np.ndarray:
        logit = (strongest @ self.weights["output"] + self.weights["bias"]).astype(float)
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))

    def chunks(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Mean responses in each chunk of the concatenated texts, each text's first chunk, and the padded data.

        A chunk starts at every half chunk of the padded data; after the last text's one there is no more.
        """
        length = np.diff(starts)
        halves = np.maximum(2, -(-(length + WIDTH) // _HALF))
        begins = np.concatenate([[0], np.cumsum(halves)])
        padded = np.zeros(begins[-1] * _HALF, np.uint8)
        # Each text starts after zeros, so the last filter places of the text before don't see it.
        padded[np.arange(len(data)) + np.repeat(begins[:-1] * _HALF + WIDTH - starts[:-1], length)] = data
        half = self.responses(padded)
        chunk = (half[:-1] + half[1:]) / 2
        # The pair of halves that spans two texts belongs to neither.
        chunk[begins[1:-1] - 1] = 0
        return chunk, begins[:-1], padded

    def scores(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The probability of each of the concatenated texts."""
        chunk, begins, _ = self.chunks(data, starts)
        return self.probability(np.maximum.reduceat(chunk, begins, axis=0))

    def gradients(self, texts: list[np.ndarray], labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the log loss over whole texts; only the chunks with a filter's strongest response have a part in it."""
        w, n = self.weights, len(texts)
        chunk, begins, padded = self.chunks(np.concatenate(texts), np.cumsum([0, *map(len, texts)]))
        which = np.stack([a + x.argmax(axis=0) for a, x in zip(begins, np.split(chunk, begins[1:]), strict=True)])
        strongest = np.take_along_axis(chunk, which, axis=0)
        error = (self.probability(strongest) - labels).astype(np.float32) / n
        used, place = np.unique(which, return_inverse=True)
        places = CHUNK // STEP
        back = np.zeros((len(used), FILTERS), np.float32)
        back[place.reshape(which.shape), np.arange(FILTERS)] = error[:, None] * w["output"] / places
        spots = (np.arange(0, CHUNK, STEP)[:, None] + np.arange(WIDTH)).ravel()
        seen = np.append(padded, np.zeros(WIDTH, np.uint8))[used[:, None] * _HALF + spots].reshape(-1, WIDTH)
        rows = w["codes"][seen].reshape(len(seen), -1)
        moved = np.repeat(back, places, axis=0) * (rows @ w["filters"] + w["offsets"] > 0)
        coded = (moved @ w["filters"].T).reshape(-1, CODE)
        codes = np.stack([np.bincount(seen.ravel(), coded[:, k], 256) for k in range(CODE)], axis=1)
        return {"codes": codes.astype(np.float32), "filters": rows.T @ moved, "offsets": moved.sum(axis=0),
                "output": strongest.T @ error, "bias": error.sum(keepdims=True)}

    def fit(self, texts: list[np.ndarray], labels: np.ndarray, rate: float = 0.02) -> ByteNetwork:
        """Adam over BATCHES random batches, with a falling rate."""
        random = np.random.default_rng(1)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for t in range(1, BATCHES + 1):
            some = random.integers(0, len(labels), BATCH)
            for k, g in self.gradients([texts[i] for i in some], labels[some]).items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                move = first[k] / (1 - 0.9**t) / (np.sqrt(second[k] / (1 - 0.999**t)) + 1e-7)
                self.weights[k] -= np.float32(rate * (1 - t / (BATCHES + 1))) * move.astype(np.float32)
        return self


def fit_quality(labelled: DataFrame, sample: int = SAMPLE) -> ByteNetwork:
    """Learn from about ``sample`` rows of ``doc_id``, ``text`` and ``quality`` (0 or 1).

    Rows are chosen by a hash of their doc_id, and their whole texts are learned from.  They
    reach the driver, so there are fewer rows if they would hold more than about SAMPLE_BYTES.
    Rows without a text or quality are left out; without any row, the network stays as it starts.
    """
    usable = labelled.where("text is not null and quality is not null").selectExpr(
        "doc_id", "cast(quality as int) quality", "cast(cast(text as string) as binary) text")
    place = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1_000_000))
    share = sample / max(1, usable.count())
    # Only the sampled texts are measured, so the others aren't moved.
    size = usable.where(place < share * 1_000_000).agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    chosen = usable.where(place < share * min(1, SAMPLE_BYTES / max(1, size)) * 1_000_000)
    rows = in_small_batches(chosen).toArrow().sort_by("doc_id")
    network = ByteNetwork()
    if rows.num_rows:
        texts = [np.frombuffer(x.as_buffer(), np.uint8) for x in rows.column("text")]
        network.fit(texts, rows.column("quality").to_numpy().astype(np.float32))
    return network


def score_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """The columns of ``docs`` with ``quality_score``, the probability that the whole ``text`` is good.

    Null and empty texts are scored like a text of zero bytes.  Only the text decides.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [shared.value.scores(data, starts) for _, _, data, starts in text_slices(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(made) if made else [], pa.float64())],
                                             names=[*batch.schema.names, "quality_score"])

    kept = docs.drop("quality_score").withColumn("text", F.col("text").cast("string"))
    return in_small_batches(kept).mapInArrow(score, kept.withColumn("quality_score", F.lit(0.0)).schema)
