"""Word shingles of whole texts as 64-bit hashes, computed on raw UTF-8 bytes with numpy.

A word is a maximal run of bytes other than space and the control characters tab to
carriage return; A-Z count as a-z.  Texts are hashed many at a time: a prefix sum of
position-weighted byte codes gives the hash of any word as one subtraction.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SLICE_BYTES = 1 << 19  # texts are processed in slices of about this size, so memory stays flat
SLICE_TEXTS = 256

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_CODES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_CODES[65:91] = _CODES[97:123]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that all bits depend on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, np.uint64(base), np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = {"up": _powers(_MULTIPLIER, 1 << 16), "down": _powers(_INVERSE, 1 << 16)}


def _grown(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS["up"]) < n:
        _POWERS["up"], _POWERS["down"] = _powers(_MULTIPLIER, 2 * n), _powers(_INVERSE, 2 * n)
    return _POWERS["up"], _POWERS["down"]


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in the concatenated texts, and the text number of each word.

    ``data`` holds the bytes of the texts one after the other; ``starts`` has the offset
    of each text and, last, the end.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = starts[:-1][starts[:-1] < len(data)]
    begins[edges] = inside[edges]
    first = np.flatnonzero(begins)
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | begins[1:]
    last = np.flatnonzero(ends)
    up, down = _grown(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * up[: len(data)], out=total[1:])
    hashes = mix((total[last + 1] - total[first]) * down[first])
    return hashes, np.searchsorted(starts, first, side="right") - 1


def shingle_hashes(words: np.ndarray, owner: np.ndarray, n_texts: int,
                   size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, sorted, and the offsets of each text's run.

    A text of fewer than ``size`` words has its whole sequence as its one shingle; a text
    without words has none.
    """
    counts = np.bincount(owner, minlength=n_texts)
    begins = np.concatenate([[0], np.cumsum(counts)])
    n = len(words)
    step = np.uint64(0xD6E8FEB86659FD93)
    rolled = np.zeros(n, np.uint64)
    for k in range(size):  # a word that the text no longer has adds nothing
        there = np.arange(n) + k < begins[owner + 1] if n else np.zeros(0, bool)
        part = np.zeros(n, np.uint64)
        part[: n - k if k < n else 0] = words[k:]
        rolled = rolled * step + np.where(there, part, np.uint64(0))
    full = (np.arange(n) + size <= begins[owner + 1]) | (np.arange(n) == begins[owner])
    hashes, owner = mix(rolled[full]), owner[full]
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    hashes, owner = hashes[new], owner[new]
    return hashes, np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=n_texts))])


def in_small_batches(texts: DataFrame) -> DataFrame:
    """The same rows; from now on the session hands Python at most SLICE_TEXTS rows at a time.

    Texts are long, and a batch is held by Spark and by Python at once.
    """
    conf, name = texts.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(name)) <= SLICE_TEXTS:
        conf.set(name, SLICE_TEXTS)
    return texts


def text_slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first, end, bytes, starts) of runs of SLICE_TEXTS texts at most that hold about SLICE_BYTES together.

    A null text counts as empty.  A longer text is a run of its own and stays whole.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        end = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        end = min(max(end, first + 1), first + SLICE_TEXTS, len(texts))
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in order."""
    for first, end, data, starts in text_slices(texts):
        words, owner = word_hashes(data, starts)
        hashes, at = shingle_hashes(words, owner, end - first, size)
        for i in range(end - first):
            yield hashes[at[i] : at[i + 1]]
