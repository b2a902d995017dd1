"""Near-duplicate documents: an exact-threshold Jaccard join on word shingles by PartEnum signatures.

Sets whose Jaccard similarity reaches the threshold differ in few elements, so after the
feature domain is cut into more parts than that, they agree on at least one whole part.
Each set emits, for its size band and the one below, a hash of its content in each part.
Small sets have few parts, so the domain is cut in several ways, and the smallest sets
enumerate their large subsets instead.  Sets that share a signature are candidates, a parity
bitmap drops candidates that provably differ too much, and the full shingle sets decide the rest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressmetrics.llm.components import connected_components, join_ids
from pressmetrics.llm.groups import cells, to_meet, with_cells
from pressmetrics.llm.shingles import in_small_batches, mix, shingle_sets
from pressmetrics.session import cut_lineage

WORDS = 5
PERCENT = 75
SMALL = 9       # up to this size, all subsets that may be common to two similar sets are enumerated
PARTS = 64      # parts of larger sets that sign, or a few more.  Two sets at the threshold agree on each
                # with probability 0.24 or more, so they miss all of them about once in 10^7 pairs
DEALS = 8       # tasks among which the signatures of one leader are dealt; a pair is found once in each at most


def band_starts(percent: int) -> np.ndarray:
    """Smallest set size of each band: similar sets are in one band or in neighbouring ones."""
    starts = [1]
    while starts[-1] < 1 << 40:
        starts.append(starts[-1] * 100 // percent + 1)
    return np.array(starts)


def differing(band: int, starts: np.ndarray, percent: int) -> int:
    """The most elements in which two similar sets differ, the smaller one being in ``band``."""
    top = int(starts[band + 1]) - 1
    return (top + top * 100 // percent) * (100 - percent) // (100 + percent)


@cache
def _choices(n: int, left_out: int) -> np.ndarray:
    return np.array(list(combinations(range(n), left_out)), np.int64).reshape(math.comb(n, left_out), left_out)


def signatures(items: np.ndarray, starts: np.ndarray, percent: int) -> np.ndarray:
    """The signatures of one set of 64-bit hashes, for its own band and the one below.

    Two similar sets share one in the band of the smaller set.  A set so small that it is only
    similar to equal ones has none.
    """
    n = len(items)
    if 100 * n < percent * (n + 1):
        return np.zeros(0, np.uint64)
    own = int(np.searchsorted(starts, n, side="right")) - 1
    found = []
    for band in (own, own - 1):
        if band < 0:
            continue
        top, label = int(starts[band + 1]) - 1, mix(np.array([band << 32], np.uint64))
        salted = mix(items + np.uint64(band))
        if top <= SMALL:
            # What two similar sets have in common is either one with a quarter left out at most.
            for left_out in range(max(0, n - top), n * (100 - percent) // 100 + 1):
                found.append(mix(salted.sum(dtype=np.uint64) - salted[_choices(n, left_out)].sum(axis=1, dtype=np.uint64) + label))
            continue
        # The sets differ in fewer elements than there are parts, so they agree on a part.  It may
        # hold too little to tell unrelated sets apart; then another way to cut the domain decides.
        parts = differing(band, starts, percent) + 1
        ways = -(-PARTS // parts)
        sums, count = np.zeros(ways * parts, np.uint64), np.zeros(ways * parts, np.int64)
        for way in range(ways):
            place = (mix(items + np.uint64(way << 40)) if way else items) >> np.uint64(17)
            part = (place % np.uint64(parts)).astype(np.int64)
            used = part < PARTS
            np.add.at(sums, part[used] + way * parts, salted[used])
            np.add.at(count, part[used] + way * parts, 1)
        found.append(mix(sums + mix(np.arange(len(sums), dtype=np.uint64) + label))[count > 1])
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def parity_words(size: int) -> int:
    """64-bit words in the parity bitmap of a set: a power of two, two bits per element or more."""
    return 1 << max(0, math.ceil(math.log2(max(size, 1) / 32)))


def parity_bitmap(items: np.ndarray, words: int) -> np.ndarray:
    """Bit i tells whether an odd number of elements falls on it.

    Sets that differ in d elements have bitmaps that differ in d bits at most.
    """
    odd = np.bincount((items >> np.uint64(7)).astype(np.int64) & (words * 64 - 1), minlength=words * 64) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def _folded(bitmap: np.ndarray, words: int) -> np.ndarray:
    """The bitmap at a smaller width, as if it had been built so."""
    return np.bitwise_xor.reduce(bitmap.reshape(-1, words), axis=0)


def _described(words: int, percent: int):
    """Size, fingerprint, bitmap and signatures of each document's shingle set."""
    starts = band_starts(percent)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, prints, others, bitmaps, signs = [], [], [], [], []
            for items in shingle_sets(batch.column("text"), words):
                sizes.append(len(items))
                prints.append(int(items.sum(dtype=np.uint64).view(np.int64)) if len(items) else 0)
                others.append(int(mix(items).sum(dtype=np.uint64).view(np.int64)) if len(items) else 0)
                bitmaps.append(parity_bitmap(items, parity_words(len(items))).tobytes())
                signs.append(signatures(items, starts, percent).view(np.int64))
            ends = np.concatenate([[0], np.cumsum([len(x) for x in signs])]).astype(np.int32)
            flat = pa.array(np.concatenate(signs) if signs else np.zeros(0, np.int64), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(prints, pa.int64()),
                 pa.array(others, pa.int64()), pa.array(bitmaps, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends), flat)],
                names=["doc_id", "n_shingles", "print_a", "print_b", "bitmap", "signatures"])

    return describe


def _close(size_a: np.ndarray, size_b: np.ndarray, maps_a: list, maps_b: list, percent: int) -> np.ndarray:
    """False for pairs that sizes or bitmaps prove to be below the threshold."""
    keep = np.minimum(size_a, size_b) * 100 >= np.maximum(size_a, size_b) * percent
    most = (size_a + size_b) * (100 - percent)
    for i in np.flatnonzero(keep):
        width = min(len(maps_a[i]), len(maps_b[i]))
        apart = int(np.bitwise_count(_folded(maps_a[i], width) ^ _folded(maps_b[i], width)).sum())
        keep[i] = apart * (100 + percent) <= most[i]
    return keep


def _bitmaps(column: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(x, np.uint64) for x in column.to_pylist()]


def _near_leaders(percent: int):
    """Of pairs with both bitmaps, those that may be similar."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            close = _close(batch.column("size_a").to_numpy(), batch.column("size_b").to_numpy(),
                           _bitmaps(batch.column("map_a")), _bitmaps(batch.column("map_b")), percent)
            yield batch.select(["a", "b"]).filter(pa.array(close, pa.bool_()))

    return keep


def _near_members(percent: int):
    """Pairs of a cell in different components that may be similar; a pair of several cells in a row comes once."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[tuple[int, int]] = set()
        for cell in cells(batches, "signature"):
            comp, size, ids = (cell.column(c).to_numpy() for c in ("comp", "n_shingles", "rep"))
            low = np.minimum(size[:, None], size[None, :]) * 100 >= np.maximum(size[:, None], size[None, :]) * percent
            i, j = np.nonzero(to_meet(cell) & (comp[:, None] != comp[None, :]) & low)
            if not len(i):
                continue
            maps = _bitmaps(cell.column("bitmap"))
            width = min(map(len, maps))
            flat = np.stack([_folded(x, width) for x in maps])
            for at in range(0, len(i), 1 << 18):
                x, y = i[at : at + (1 << 18)], j[at : at + (1 << 18)]
                apart = np.bitwise_count(flat[x] ^ flat[y]).sum(axis=1, dtype=np.int64)
                near = apart * (100 + percent) <= (size[x] + size[y]) * (100 - percent)
                new = set(zip(ids[x[near]].tolist(), ids[y[near]].tolist(), strict=True)) - seen
                if new:
                    a, b = map(list, zip(*new, strict=True))
                    yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])
                    seen = seen | new if len(seen) < 1 << 18 else new

    return find


def _shingled(words: int):
    """The sorted shingle hashes of each document."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [x.tobytes() for x in shingle_sets(batch.column("text"), words)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(held, pa.binary())], names=["doc_id", "items"])

    return sets


def _verified(items: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs whose shingle sets reach the threshold."""

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("items_a"), batch.column("items_b"), strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    a = items.select(F.col("doc_id").alias("a"), F.col("items").alias("items_a"))
    b = items.select(F.col("doc_id").alias("b"), F.col("items").alias("items_b"))
    return pairs.join(a, "a").join(b, "b").mapInArrow(decide, "a long, b long")


def near_duplicate_groups(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Groups of near-duplicate documents: one row per document.

    ``docs`` has ``doc_id`` (long, unique) and ``text``; other columns are ignored.  Two
    documents link when their sets of distinct ``words``-word shingles have a Jaccard
    similarity of ``percent`` per cent or more.  Returns ``doc_id``, ``n_shingles`` (the
    size of the set) and ``component_id`` (the smallest doc_id reachable by links, the own
    one included).

    A text with fewer words is one shingle; a null or blank text has none and links with
    nothing.  Documents with equal sets are joined through their smallest doc_id before
    any comparison, so masses of copies cost one row each.  Near copies are first compared
    with the smallest document of each signature of theirs; after that, only candidates that aren't in one
    component yet are compared.  A repeated doc_id counts as one more copy.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    made = cut_lineage(in_small_batches(docs).mapInArrow(
        _described(words, percent),
        "doc_id long, n_shingles long, print_a long, print_b long, bitmap binary, signatures array<long>"))
    key = ["n_shingles", "print_a", "print_b"]
    full = made.where("n_shingles > 0")
    reps = full.groupBy(*key).agg(F.min("doc_id").alias("rep"))
    copies = full.select("doc_id", *key).join(reps, key).select(F.col("doc_id").alias("a"), F.col("rep").alias("b")).where("a <> b")

    alone = full.join(reps.select(F.col("rep").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    described = alone.select(F.col("doc_id").alias("rep"), "n_shingles", "bitmap")
    signs = alone.select(F.col("doc_id").alias("rep"), F.explode("signatures").alias("signature"))
    shared = signs.groupBy("signature").count().where("count > 1").select("signature")
    members = cut_lineage(signs.join(shared, "signature").distinct())
    leaders = members.groupBy("signature").agg(F.min("rep").alias("leader"))

    a = described.toDF("a", "size_a", "map_a")
    b = described.toDF("b", "size_b", "map_b")
    led = members.join(leaders, "signature").where("rep <> leader").select(F.col("rep").alias("a"), F.col("leader").alias("b")).distinct()
    led = led.join(a, "a").join(b, "b").mapInArrow(_near_leaders(percent), "a long, b long")
    # The full sets of those that share a signature are taken from the texts again.
    items = cut_lineage(join_ids(docs, members.select(F.col("rep").alias("doc_id")).distinct(), "left_semi")
                        .mapInArrow(_shingled(words), "doc_id long, items binary"))
    links = cut_lineage(_verified(items, led, percent))

    tied = connected_components(links).toDF("rep", "comp")
    placed = members.join(tied, "rep", "left").withColumn("comp", F.coalesce("comp", "rep"))
    mixed = placed.groupBy("signature").agg(F.min("comp").alias("x"), F.max("comp").alias("y"), F.min("rep").alias("leader"))
    placed = with_cells(placed.join(mixed.where("x <> y").select("signature", "leader"), "signature"), "signature", "rep")
    # Signatures with the same smallest document have many pairs in common, so they go to a few tasks.
    placed = placed.withColumn("deal", F.pmod("signature", F.lit(DEALS)))
    dealt = (placed.join(described, "rep").repartition("leader", "deal", "low", "high")
             .sortWithinPartitions("leader", "deal", "signature", "low", "high"))
    rest = cut_lineage(dealt.mapInArrow(_near_members(percent), "a long, b long").distinct())
    links = links.union(_verified(items, rest, percent)).union(copies)
    groups = connected_components(links).withColumnRenamed("id", "doc_id")
    return made.select("doc_id", "n_shingles").join(groups, "doc_id", "left").withColumn(
        "component_id", F.coalesce("component_id", "doc_id"))
