"""Mixing sources to target weights by balanced sampling with the cube method.

Every document gets an inclusion probability from its source's target.  The cube method
moves the probabilities of a few documents at a time along directions that change neither
the expected number of documents nor the expected number of words, until each is 0 or 1.
What stays undecided in one block of documents is gathered and decided with the remains of
others; only the last one or two documents of a source are rounded.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pressmetrics.session import cut_lineage


WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST = 2
BLOCK = 4096
_EDGE = 1e-9


def word_count(text: Column) -> Column:
    """Runs of characters other than space and the controls tab to carriage return; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """Adds ``target``, the words to take, to a table of ``source`` and ``source_size``.

    Sources in code point order, null last, have the weights in turn and split ``share``
    times all words by them.  A target stops at ``most`` times its source's size, and the
    others take up the excess by weight.  The table has one row per source.
    """
    listed = sources.withColumn("nth", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("nth") % len(weights) + 1).cast("int"))
    listed = listed.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(most)))
    # Filling all sources at a common level per weight, the ones with the lowest cap per weight are full first.
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), "nth")
    full = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    whole = by_cap.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(whole) * F.lit(float(share)) - F.coalesce(F.sum("cap").over(full), F.lit(0.0))
    open_weight = F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    levels = listed.withColumn("level", left / open_weight)
    fits = F.when(F.col("level") <= F.col("cap") / F.col("weight"), F.col("level"))
    level = F.first(fits, ignorenulls=True).over(whole)
    return levels.withColumn("target", F.least("cap", F.coalesce(level * F.col("weight"), F.col("cap")))).select(*sources.columns, "target")


def flight(p: np.ndarray, size: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Inclusion probabilities after the flight phase: all but two at most are 0 or 1.

    Their sum and their sum weighted by size stay as they were.
    """
    p, sizes, draws = p.tolist(), size.astype(float).tolist(), iter(random.random(3 * len(p) + 3).tolist())
    waiting = [i for i in range(len(p)) if _EDGE < p[i] < 1 - _EDGE][::-1]
    active: list[int] = []
    while True:
        while waiting and len(active) < 3:
            active.append(waiting.pop())
        s = [sizes[i] for i in active]
        if len(active) == 3 and (s[0] != s[1] or s[1] != s[2]):
            way = [s[2] - s[1], s[0] - s[2], s[1] - s[0]]
        elif len(active) > 1 and s[0] == s[1]:
            way = [1.0, -1.0, 0.0]
        else:
            break
        up = min((1 - p[i]) / w if w > 0 else -p[i] / w for i, w in zip(active, way, strict=False) if w)
        down = min(p[i] / w if w > 0 else (p[i] - 1) / w for i, w in zip(active, way, strict=False) if w)
        move = up if next(draws) * (up + down) < down else -down
        for i, w in zip(active, way, strict=False):
            p[i] += move * w
            p[i] = 0.0 if p[i] < _EDGE else 1.0 if p[i] > 1 - _EDGE else p[i]
        active = [i for i in active if 0 < p[i] < 1]
    return np.array(p)


def landing(p: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Rounds the last undecided probabilities so that the words taken stay nearest to plan."""
    left = np.flatnonzero((p > 0) & (p < 1))
    choices = np.array(list(product((0.0, 1.0), repeat=len(left))))
    p = p.copy()
    p[left] = choices[np.argmin(np.abs((choices - p[left]) @ size[left].astype(float)))]
    return p


def _decided(last: bool):
    def decide(rows: pd.DataFrame) -> pd.DataFrame:
        # Long documents first: the last ones, which have to be rounded, are then short.
        rows = rows.sort_values(["size", "doc_id"], ascending=[False, True])
        size = rows["size"].to_numpy()
        p = flight(rows["p"].to_numpy(), size, np.random.default_rng([int(rows["block"].iloc[0]), len(rows)]))
        return rows.assign(p=landing(p, size) if last else p)

    return decide


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: int = MOST) -> DataFrame:
    """How often the mix takes each document: one row per document.

    ``docs`` has ``doc_id`` (long), ``text`` and ``source``.  Returns ``doc_id``, ``size``
    (words), ``source``, ``source_size``, ``target`` (words that the mix should take of the
    source) and ``copies`` (times that it takes the document, ``most`` at most).

    Targets follow :func:`source_targets`.  A source whose target is r times its size takes
    each document floor(r) times, and once more those that the cube method picks.  A null
    text has no words; a null source is a source.  Reruns give the same mix.  A source
    without words has the target 0 and is not taken.
    """
    sized = cut_lineage(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                                    word_count(F.col("text").cast("string")).alias("size")))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    targets = cut_lineage(source_targets(sources, weights, share, most))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    planned = (sized.withColumn("key", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
               .join(F.broadcast(targets) if targets.count() <= 100_000 else targets, sized["source"].eqNullSafe(targets["source"]))
               .select("doc_id", sized["source"], "key", "size", "source_size", "target", "n", ratio.alias("ratio"))
               .withColumn("whole", F.floor(F.col("ratio") + _EDGE).cast("int"))
               .withColumn("p", F.greatest(F.lit(0.0), F.col("ratio") - F.col("whole"))))

    most_rows = targets.agg(F.max("n")).first()[0] or 0
    open_rows, picks = planned.select("doc_id", "key", "size", "n", "p"), []
    while True:
        last = most_rows <= BLOCK
        block = F.pmod(F.xxhash64("doc_id", "size"), F.ceil(F.col("n") / BLOCK)).cast("int")
        moved = cut_lineage(open_rows.withColumn("block", block).groupBy("key", "block").applyInPandas(
            _decided(last), "doc_id long, key string, size long, n long, p double, block int"))
        picks.append(moved.where("p = 1"))
        if last:
            break
        left = moved.where("p > 0 and p < 1")
        counts = left.groupBy("key").agg(F.count("*").alias("n"))
        open_rows = cut_lineage(left.drop("n", "block").join(counts, "key").select("doc_id", "key", "size", "n", "p"))
        most_rows = open_rows.agg(F.max("n")).first()[0] or 0
    picked = picks[0]
    for more in picks[1:]:
        picked = picked.union(more)
    picked = picked.groupBy("doc_id", "key", "size").agg(F.count("*").alias("picked"))
    # Equal rows share one count of picks and take them in turn.
    nth = F.row_number().over(Window.partitionBy("doc_id", "key", "size").orderBy("p"))
    return (planned.withColumn("nth", nth).join(picked, ["doc_id", "key", "size"], "left")
            .withColumn("copies", F.col("whole") + F.when(F.col("nth") <= F.col("picked"), 1).otherwise(0))
            .select("doc_id", "size", "source", "source_size", "target", "copies"))
