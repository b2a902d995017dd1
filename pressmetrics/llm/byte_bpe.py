"""Byte-level BPE encoding and decoding of whole texts with a public rank file.

The next merge of a piece is always its leftmost pair of lowest rank.  A segment tree over
the byte positions keeps that pair at its root: a merge changes the pairs of at most three
positions, and each change costs a walk from a leaf to the root.  So a piece of n bytes
takes about n log n steps, however long it is.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from pressmetrics.llm.shingles import in_small_batches, text_slices

RANK_FILE = "byte_bpe_50k.tiktoken"
# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED = 200_000  # pieces whose ids a task keeps at hand

CODED = "doc_id long, ids array<int>, decoded binary"

Batches = Iterator[pa.RecordBatch]

_NONE = 1 << 62


def load_ranks(path: str | None = None) -> dict[bytes, int]:
    """The vocabulary of a rank file: token bytes to id.  The default is in the folder TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encode_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one piece."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    size = 1 << (n - 1).bit_length()
    after = list(range(1, n + 1))   # where the token that starts here ends
    before = list(range(-1, n - 1))  # where the token in front of it starts
    # A leaf holds rank * size + position, so the smallest entry is the leftmost lowest pair.
    tree = [_NONE] * (2 * size)
    for i in range(n - 1):
        rank = ranks.get(piece[i : i + 2])
        if rank is not None:
            tree[size + i] = rank * size + i
    for node in range(size - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right

    def put(i: int, end: int) -> None:
        rank = ranks.get(piece[i:end]) if end else None
        node = size + i
        tree[node] = _NONE if rank is None else rank * size + i
        while node > 1:
            node >>= 1
            left, right = tree[2 * node], tree[2 * node + 1]
            tree[node] = left if left < right else right

    while tree[1] != _NONE:
        i = tree[1] % size
        gone = after[i]
        end = after[gone]
        after[i] = end
        put(gone, 0)
        if end < n:
            before[end] = i
            put(i, after[end])
        else:
            put(i, 0)
        if before[i] >= 0:
            put(before[i], end)
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at : after[at]]])
        at = after[at]
    return ids


class Vocabulary:
    """Token ids by bytes, and a sorted table of the pairs of tokens that merge into a token."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes_id = np.array([ranks[bytes([b])] for b in range(256)])
        self.base = max(ranks.values()) + 1
        pairs = {ranks[token[:i]] * self.base + ranks[token[i:]]: rank for token, rank in ranks.items()
                 for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks}
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[x] for x in self.pairs.tolist()], np.int64)

    def leaves(self, left: np.ndarray, right: np.ndarray, place: np.ndarray, size: int) -> np.ndarray:
        """Leaf entries of pairs of tokens."""
        keys = left * self.base + right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.merged[at] * size + place, _NONE)


def encode_short(pieces: list[bytes], vocabulary: Vocabulary, size: int) -> list[bytes]:
    """The ids, as packed 32-bit integers, of pieces of at most ``size`` (a power of two) bytes.

    As :func:`encode_piece`, with one tree for each piece and a merge in all trees at a time.
    """
    m, n = len(pieces), np.array([len(x) for x in pieces])
    raw = np.frombuffer(b"".join(x.ljust(size, b"\0") for x in pieces), np.uint8).reshape(m, size)
    token = np.concatenate([vocabulary.bytes_id[raw], np.zeros((m, 1), np.int64)], axis=1)
    after = np.tile(np.arange(1, size + 2), (m, 1))
    before = np.tile(np.arange(-1, size), (m, 1))
    tree = np.full((m, 2 * size), _NONE)
    row, place = np.nonzero(np.arange(size) < n[:, None] - 1)
    tree[row, size + place] = vocabulary.leaves(token[row, place], token[row, place + 1], place, size)
    for node in range(size - 1, 0, -1):
        tree[:, node] = np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1])
    rows = np.flatnonzero(tree[:, 1] != _NONE)
    while len(rows):
        rank, i = np.divmod(tree[rows, 1], size)
        gone = after[rows, i]
        end, front = after[rows, gone], before[rows, i]
        token[rows, i], after[rows, i], before[rows, end] = rank, end, i
        tree[rows, size + gone] = _NONE
        tree[rows, size + i] = np.where(end < n[rows], vocabulary.leaves(rank, token[rows, end], i, size), _NONE)
        led = front >= 0
        tree[rows[led], size + front[led]] = vocabulary.leaves(token[rows[led], front[led]], rank[led], front[led], size)
        nodes = np.stack([gone, i, np.where(led, front, i)]) + size
        while nodes[0, 0] > 1:
            nodes >>= 1
            tree[rows, nodes] = np.minimum(tree[rows, 2 * nodes], tree[rows, 2 * nodes + 1])
        rows = rows[tree[rows, 1] != _NONE]
    # A token is left where following the ends from the start arrives.
    alive = np.zeros((m, size + 2), bool)
    at = np.zeros(m, np.int64)
    while (at < n).any():
        alive[np.arange(m), at] = at < n
        at = np.where(at < n, after[np.arange(m), np.minimum(at, size)], at)
    ids, counts = token[alive[:, : size + 1]].astype(np.int32), alive.sum(axis=1)
    packed, ends = ids.tobytes(), (np.cumsum(counts) * 4).tolist()
    return [packed[start:end] for start, end in zip([0, *ends], ends, strict=False)]


class Pieces(dict):
    """Packed ids by piece, for the pieces met lately."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, piece: str) -> bytes:
        return np.array(encode_piece(piece.encode(), self.vocabulary.ranks), np.int32).tobytes()

    def learn(self, pieces: set[str]) -> None:
        """Encode the short ones of these pieces that aren't known, together."""
        new = {piece: piece.encode() for piece in pieces if piece not in self}
        if len(self) + len(new) > REMEMBERED:
            self.clear()
            new = {piece: piece.encode() for piece in pieces}
        groups: dict[int, list[str]] = {4: [], 8: [], 16: [], 32: []}
        for piece, content in new.items():
            if len(content) <= 32:
                groups[max(4, 1 << (len(content) - 1).bit_length())].append(piece)
        for size, group in groups.items():
            if group:
                self.update(zip(group, encode_short([new[k] for k in group], self.vocabulary, size), strict=True))


def _encoder(docs: DataFrame, ranks: dict[bytes, int], pattern: str) -> Callable[[Batches], Batches]:
    """Turns batches of ``doc_id`` and ``text`` into batches of ``doc_id`` and ``ids``."""
    shared = docs.sparkSession.sparkContext.broadcast(Pieces(Vocabulary(ranks)))

    def encode(batches: Batches) -> Batches:
        pieces, split = shared.value, regex.compile(pattern).findall  # later tasks of a worker find its pieces
        for batch in batches:
            texts = batch.column("text")
            for first, end, _, _ in text_slices(texts):
                found = [split(text or "") for text in texts.slice(first, end - first).to_pylist()]
                pieces.learn(set(chain.from_iterable(found)))
                ids = [np.frombuffer(b"".join(map(pieces.__getitem__, own)), np.int32) for own in found]
                offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, end - first), pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))],
                    names=["doc_id", "ids"])

    return encode


def _decoder(docs: DataFrame, ranks: dict[bytes, int]) -> Callable[[Batches], Batches]:
    """Adds ``decoded`` to batches of ``doc_id`` and ``ids``, one row at a time."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def decode(batches: Batches) -> Batches:
        tokens = [b""] * (max(shared.value.values()) + 1)
        for token, rank in shared.value.items():
            tokens[rank] = token
        lengths = np.array([len(x) for x in tokens])
        starts, held = np.cumsum(lengths) - lengths, np.frombuffer(b"".join(tokens), np.uint8)
        for batch in batches:
            for row in range(batch.num_rows):
                one = batch.slice(row, 1)
                ids = one.column("ids").flatten().to_numpy()
                long = lengths[ids]
                source = np.repeat(starts[ids] - (np.cumsum(long) - long), long) + np.arange(long.sum())
                yield pa.RecordBatch.from_arrays([*one.select(["doc_id", "ids"]).columns, pa.array([held[source].tobytes()], pa.binary())],
                                                 names=["doc_id", "ids", "decoded"])

    return decode


def _texts(docs: DataFrame) -> DataFrame:
    return in_small_batches(docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text"))


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], pattern: str = PATTERN) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of the whole ``text``, each match of the pattern by itself.

    There are no special tokens: their strings are ordinary text.  A null text is empty and
    has no ids.  Rows are independent; the vocabulary is all that the tasks share.
    """
    return _texts(docs).mapInArrow(_encoder(docs, ranks, pattern), "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Adds ``decoded``, the bytes that the ``ids`` stand for, to ``doc_id`` and ``ids``.  Null ids give no bytes."""
    return encoded.select("doc_id", "ids").mapInArrow(_decoder(encoded, ranks), CODED)


def encode_and_decode(docs: DataFrame, ranks: dict[bytes, int], pattern: str = PATTERN) -> DataFrame:
    """As :func:`decode_ids` of :func:`encode_texts`, in one Python process a task instead of two."""
    encode, decode = _encoder(docs, ranks, pattern), _decoder(docs, ranks)
    return _texts(docs).mapInArrow(lambda batches: decode(encode(batches)), CODED)
