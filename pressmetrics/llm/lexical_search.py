"""Exact ranked lexical search of many items at once with two trees.

Items and documents are sparse vectors over the items' terms: an item has the weight of each
of its terms, a document has what each of them adds.  Both are halved again and again into
trees, similar vectors together, and every node holds the largest value of each term below
it.  The product of two nodes bounds every score between their members.  So where it is below
the weakest kth score of the node's items, the whole batch of pairs is left out, and no pair
that could be in a result is.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pressmetrics.llm.shingles import in_small_batches
from pressmetrics.llm.terms import split_terms
from pressmetrics.session import cut_lineage

GAPS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
ITEM_BYTES = 1 << 21  # text of the items searched in one pass over the documents
DEPTH = 6             # times that the vectors of a tree are halved
LEAF = 64             # documents in a leaf
HELD = 1 << 23        # largest values that the leaves of a tree may hold together
MERGED = 64           # first, the winners of so many parts of the documents are merged


class Vectors:
    """Sparse vectors in rows: ``row``, ``term`` and ``value`` of each entry, sorted by row."""

    def __init__(self, row: np.ndarray, term: np.ndarray, value: np.ndarray, rows: int, terms: int):
        self.row, self.term, self.value, self.rows, self.terms = row, term, value, rows, terms

    def similar_order(self, depth: int) -> np.ndarray:
        """The rows so ordered that each half, quarter and so on holds similar ones.

        A run of rows is sorted by likeness to those that hold its most telling term, and halved.
        """
        begins = np.searchsorted(self.row, np.arange(self.rows + 1))
        parts = [np.arange(self.rows)]
        for _ in range(depth):
            halves = []
            for part in parts:
                size = begins[part + 1] - begins[part]
                if len(part) > 1 and size.any():
                    entries = np.repeat(begins[part] - np.cumsum(size) + size, size) + np.arange(size.sum())
                    row, value = np.repeat(np.arange(len(part)), size), self.value[entries].astype(float)
                    there, term, count = np.unique(self.term[entries], return_inverse=True, return_counts=True)
                    holding = np.zeros(len(part), bool)
                    holding[row[term == np.argmax(np.bincount(term, value) * (1 - count / len(part)))]] = True
                    likeness = np.bincount(term, value * holding[row]) / max(1, holding.sum()) - np.bincount(term, value) / len(part)
                    part = part[np.argsort(-np.bincount(row, value * likeness[term], len(part)), kind="stable")]
                halves += [part[: (len(part) + 1) // 2], part[(len(part) + 1) // 2 :]]
            parts = halves
        return np.concatenate(parts)

    def ordered(self, order: np.ndarray) -> Vectors:
        place = np.empty(self.rows, np.int64)
        place[order] = np.arange(self.rows)
        row = place[self.row]
        by_row = np.argsort(row, kind="stable")
        return Vectors(row[by_row], self.term[by_row], self.value[by_row], self.rows, self.terms)


def node_bounds(rows: int, depth: int) -> list[np.ndarray]:
    """For each level of a tree, where its nodes start among the ordered rows, and the end."""
    levels = [np.array([0, rows])]
    for _ in range(depth):
        start, end = levels[-1][:-1], levels[-1][1:]
        levels.append(np.append(np.stack([start, start + (end - start + 1) // 2], axis=1).ravel(), rows))
    return levels


class ItemTree:
    """The items as ordered weight vectors, the largest weights below each node, and the best scores so far."""

    def __init__(self, ids: np.ndarray, weights: Vectors, k: int):
        order = weights.similar_order(DEPTH)
        self.ids, self.weights = ids[order], weights.ordered(order)
        self.bounds = node_bounds(len(ids), DEPTH)
        self.levels = []
        for bounds in self.bounds:
            node = np.searchsorted(bounds, self.weights.row, side="right") - 1
            key = node * weights.terms + self.weights.term
            by_key = np.lexsort((-self.weights.value, key))
            first = by_key[np.unique(key[by_key], return_index=True)[1]]
            self.levels.append((node[first], self.weights.term[first], self.weights.value[first]))
        self.score = np.zeros((len(ids), k), np.int64)
        self.doc = np.full((len(ids), k), np.iinfo(np.int64).max)

    def alive(self, level: int, alive: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Which nodes of a level may still gain from documents that add ``most`` per term."""
        node, term, weight = self.levels[level]
        bound = np.zeros(len(alive), np.int64)
        np.add.at(bound, node, weight * most[term])
        weakest = np.full(len(alive), np.iinfo(np.int64).max)
        bounds = self.bounds[level]
        filled = np.flatnonzero(np.diff(bounds))
        weakest[filled] = np.minimum.reduceat(self.score[:, -1], bounds[filled])
        return alive & (bound > 0) & (bound >= weakest)

    def take(self, items: np.ndarray, docs: np.ndarray, added: Vectors) -> None:
        """Score ``items`` against the documents of a leaf and keep each item's best."""
        there, column = np.unique(added.term, return_inverse=True)
        table = np.zeros((len(there) + 1, len(docs)), np.int64)
        table[column + 1, added.row] = added.value
        place = np.zeros(added.terms, np.int64)
        place[there] = np.arange(1, len(there) + 1)
        used = np.isin(self.weights.row, items) & (place[self.weights.term] > 0)
        if not used.any():
            return
        row = self.weights.row[used]
        begins = np.flatnonzero(np.diff(row, prepend=-1))
        items = row[begins]
        scores = np.add.reduceat(self.weights.value[used][:, None] * table[place[self.weights.term[used]]], begins, axis=0)
        better = scores.max(axis=1) >= np.maximum(self.score[items, -1], 1)
        items, scores = items[better], scores[better]
        score = np.concatenate([self.score[items], scores], axis=1)
        doc = np.concatenate([self.doc[items], np.where(scores > 0, docs, np.iinfo(np.int64).max)], axis=1)
        best = np.lexsort((doc, -score), axis=1)[:, : self.score.shape[1]]
        self.score[items], self.doc[items] = np.take_along_axis(score, best, axis=1), np.take_along_axis(doc, best, axis=1)

    def search(self, docs: np.ndarray, added: Vectors) -> None:
        """Meet all documents of a block; ``added`` is what each term adds to their scores."""
        depth = max(0, min(DEPTH, int(math.log2(max(1, HELD // max(1, added.terms)))), math.ceil(math.log2(max(1, len(docs) / LEAF)))))
        order = added.similar_order(depth)
        docs, added = docs[order], added.ordered(order)
        bounds = node_bounds(len(docs), depth)
        leaf = np.searchsorted(bounds[-1], added.row, side="right") - 1
        most = np.zeros((len(bounds[-1]) - 1, added.terms), np.int64)
        np.maximum.at(most, (leaf, added.term), added.value)
        levels = [most]
        for _ in range(depth):
            levels.insert(0, levels[0].reshape(-1, 2, added.terms).max(axis=1))
        waiting = [(0, 0, np.ones(1, bool))]
        while waiting:
            level, node, alive = waiting.pop()
            alive = self.alive(level, alive, levels[level][node])
            if not alive.any():
                continue
            if level < depth:
                waiting += [(level + 1, 2 * node + 1, alive.repeat(2)), (level + 1, 2 * node, alive.repeat(2))]
                continue
            for below in range(level + 1, DEPTH + 1):
                alive = self.alive(below, alive.repeat(2), levels[level][node])
            start, end = bounds[-1][node : node + 2]
            first, last = np.searchsorted(added.row, [start, end])
            own = Vectors(added.row[first:last] - start, added.term[first:last], added.value[first:last], end - start, added.terms)
            self.take(np.flatnonzero(alive.repeat(np.diff(self.bounds[-1]))), docs[start:end], own)


def added_scores(count: np.ndarray, length: np.ndarray, n_docs: int, all_terms: int) -> np.ndarray:
    """What a term with ``count`` occurrences adds per weight in documents of ``length`` terms.

    It grows with the count towards a limit, more slowly in documents longer than the mean.
    """
    if len(length) and 90 * int(length.max()) * n_docs >= 1 << 63:
        against = np.array([90 * int(n) * n_docs // all_terms for n in length])
    else:
        against = 90 * length * n_docs // max(1, all_terms)
    return 1_000_000_000 * count // (1000 * count + 8 * (10 + against))


def _term_counts(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """``doc_id``, the ``length`` in terms, and numbers and counts of the vocabulary's terms in each whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, row = split_terms(batch.column("text"), GAPS)
            known = pc.index_in(terms, value_set=shared.value)
            real = known.is_valid().to_numpy(zero_copy_only=False)
            key = np.sort(row[real] * len(shared.value) + known.drop_null().to_numpy())
            first = np.flatnonzero(np.diff(key, prepend=-1))
            term, counts = key[first] % max(1, len(shared.value)), np.diff(np.append(first, len(key)))
            offsets = np.searchsorted(key[first], np.arange(batch.num_rows + 1) * len(shared.value)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(np.bincount(row, minlength=batch.num_rows), pa.int64()),
                pa.ListArray.from_arrays(offsets, pa.array(term, pa.int32())), pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int64()))],
                names=["doc_id", "length", "terms", "counts"])

    kept = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return in_small_batches(kept).mapInArrow(count, "doc_id long, length long, terms array<int>, counts array<long>")


def _ranked(rows: DataFrame, keys: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _search_block(docs: DataFrame, items: pa.Table, k: int) -> DataFrame:
    terms, row = split_terms(items.column("text").combine_chunks(), GAPS)
    coded = terms.dictionary_encode()
    vocabulary, n_terms = coded.dictionary, len(coded.dictionary)
    ids, item = np.unique(items.column("item_id").to_numpy(), return_inverse=True)
    key = np.unique(item[row] * max(1, n_terms) + coded.indices.to_numpy())

    counted = cut_lineage(_term_counts(docs, vocabulary))
    n_docs, all_terms = counted.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    holding = np.zeros(n_terms, np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    weights = Vectors(key // max(1, n_terms), key % max(1, n_terms), weight[key % max(1, n_terms)], len(ids), n_terms)
    shared = docs.sparkSession.sparkContext.broadcast((ids, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, held = ItemTree(*shared.value, k), []

        def meet() -> None:
            block = pa.Table.from_batches(held).combine_chunks()
            found, counts = block.column("terms").combine_chunks(), block.column("counts").combine_chunks()
            size = np.diff(found.offsets.to_numpy())
            length = np.repeat(block.column("length").to_numpy(), size)
            value = added_scores(counts.flatten().to_numpy(), length, n_docs, all_terms)
            tree.search(block.column("doc_id").to_numpy(), Vectors(
                np.repeat(np.arange(len(size)), size), found.flatten().to_numpy().astype(np.int64), value, len(size), n_terms))
            held.clear()

        for batch in batches:
            held.append(batch)
            if sum(x.num_rows for x in held) >= LEAF << DEPTH:
                meet()
        if held:
            meet()
        real = tree.score > 0
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(tree.ids, real.sum(axis=1))), pa.array(tree.doc[real]), pa.array(tree.score[real])],
                                         names=["item_id", "doc_id", "score"])

    usable = counted.where("doc_id is not null and size(terms) > 0")
    return usable.mapInArrow(search, "item_id long, doc_id long, score long")


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The k documents that match each item best: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.  Terms are runs
    of letters, digits and characters beyond ASCII, with A-Z lower-cased.  A term weighs more the
    fewer documents hold it; an item's repeated terms count once.  Scores are whole numbers; equal
    ones go to the smaller doc_id, and a document without a term of the item isn't ranked.

    Null and empty texts have no terms.  Rows that repeat an item_id are one item with the terms of
    all; rows that repeat a doc_id are documents of their own.  Documents without an id count in
    the weights but aren't returned; items without one are left out.  Empty tables give no rows.

    Items are searched in blocks of about ITEM_BYTES of text, each in one pass over the documents.
    So neither the driver nor a task holds more items than that, or more documents than a tree has.
    """
    asked = items.where("item_id is not null and text is not null").select(
        F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    size = asked.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    blocks = max(1, -(-size // ITEM_BYTES))
    found = None
    for block in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow()
        best = _search_block(docs, own, k)
        found = best if found is None else found.union(best)
    part = F.pmod(F.xxhash64("doc_id"), F.lit(MERGED))
    first = _ranked(found.withColumn("part", part), ["item_id", "part"], k)
    return _ranked(first, ["item_id"], k).select("item_id", "rank", "doc_id", "score")
