"""How far the sources of a language differ in their words, counted exactly.

Arrow kernels count the terms of whole texts inside the tasks.  The merged counts are cut into
columnar shards by term, and each shard compares the shares of its terms between the sources;
the shards' parts add up to the divergence of each two sources.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pressmetrics.llm.shingles import in_small_batches
from pressmetrics.llm.terms import split_terms
from pressmetrics.session import cut_lineage

GAPS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
LEAST_DOCS = 3        # a language keeps terms that so many of its documents hold
TOP_TERMS = 200
SCALE = 1_000_000_000  # shares are whole numbers of this part
HELD = 1 << 20        # partial counts that a task merges before it passes them on
SHARD = 200_000       # counts in a shard, about
SOURCES = 512         # sources that a shard compares with all others of their language
PAIRS = 1 << 21       # pairs of counts held at once

_TERM = ["lang", "source", "term"]


def _merged(parts: list[pa.Table]) -> pa.Table:
    summed = pa.concat_tables(parts).group_by(_TERM).aggregate([("n", "sum"), ("docs", "sum")])
    return summed.select([*_TERM, "n_sum", "docs_sum"]).rename_columns([*_TERM, "n", "docs"])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term per language and source, merged as far as memory allows."""
    held: list[pa.Table] = []
    for batch in batches:
        terms, row = split_terms(batch.column("text"), GAPS)
        coded = terms.dictionary_encode()
        in_doc = pa.table({"row": row, "code": coded.indices}).group_by(["row", "code"]).aggregate([([], "count_all")])
        spread = pa.table({"lang": batch.column("lang").take(in_doc["row"]), "source": batch.column("source").take(in_doc["row"]),
                           "code": in_doc["code"], "n": in_doc["count_all"]})
        summed = spread.group_by(["lang", "source", "code"]).aggregate([("n", "sum"), ([], "count_all")])
        held.append(pa.table({"lang": summed["lang"], "source": summed["source"], "term": coded.dictionary.take(summed["code"].combine_chunks()),
                              "n": summed["n_sum"], "docs": summed["count_all"]}))
        if sum(x.num_rows for x in held) > HELD:
            held = [_merged(held)]
            if held[0].num_rows > HELD // 2:
                yield from held.pop().to_batches(max_chunksize=1 << 16)
    if held:
        yield from _merged(held).to_batches(max_chunksize=1 << 16)


def kept_terms(texts: DataFrame, least_docs: int = LEAST_DOCS) -> DataFrame:
    """The terms that each language keeps, a row for each source that has them.

    ``n`` counts a term's occurrences in the source, ``lang_n`` those in the language; ``nth``
    numbers the rows of a term, so that rows with 1 count terms.
    """
    counted = in_small_batches(texts).mapInArrow(_counted, "lang string, source string, term string, n long, docs long")
    # Dealt by language and term, a term's sources need no second shuffle to meet.
    summed = counted.repartition("lang", "term").groupBy(*_TERM).agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    term = Window.partitionBy("lang", "term")
    return (summed.withColumn("held", F.sum("docs").over(term)).withColumn("lang_n", F.sum("n").over(term))
            .withColumn("nth", F.row_number().over(term.orderBy("source"))).where(F.col("held") >= least_docs).select(*_TERM, "n", "lang_n", "nth"))


def shares(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(SCALE * (count + 1) / total) without overflow, by long division in steps of a thousand."""
    whole, left = np.divmod(count + 1, total)
    for _ in range(3):
        step, left = np.divmod(left * 1000, total)
        whole = whole * 1000 + step
    return whole + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def _compared(top: int):
    """Compare the sources of one language over the terms of one shard."""
    def compare(counts: pa.Table, sources: pa.Table) -> pa.Table:
        names = sources.column("source").combine_chunks()
        total = sources.column("total").to_numpy()
        own = np.flatnonzero(sources.column("part").to_numpy() == sources.column("own_part").to_numpy())
        counts = counts.sort_by("term")
        terms, lang = counts.column("term").combine_chunks(), sources.column("lang")[0]
        n = counts.column("n").to_numpy()
        source = pa.compute.index_in(counts.column("source").combine_chunks(), value_set=names).to_numpy()
        p, q = shares(n, total[source]), shares(counts.column("lang_n").to_numpy(), counts.column("lang_total").to_numpy())
        place = np.full(len(names), -1)
        place[own] = np.arange(len(own))

        # Terms that a source uses more than its language; the first of each source can be in the result.
        more = np.flatnonzero((p > q) & (place[source] >= 0))
        value = divergence(p[more], q[more])
        order = np.lexsort((more, -value, source[more]))  # rows are in the order of their terms
        ranked = source[more][order]
        order = order[np.arange(len(order)) - np.searchsorted(ranked, ranked) < top]
        picked = more[order]

        # The divergence of sources g and h, beyond what it would be if neither had any of the terms.
        none = shares(np.zeros(len(names), np.int64), total)
        base = divergence(none[own][:, None], none)
        beyond = np.zeros((len(own), len(names)), np.int64)
        for mine in (True, False):  # terms of g as if h had none, then terms of h as if g had none
            used, times = np.unique(np.stack([source, n])[:, place[source] >= 0] if mine else np.stack([source, n]), axis=1, return_counts=True)
            share = shares(used[1], total[used[0]])
            for at in range(0, len(share), 4096):
                some, which, often = share[at : at + 4096, None], used[0][at : at + 4096], times[at : at + 4096, None]
                if mine:
                    np.add.at(beyond, place[which], often * (divergence(some, none) - base[place[which]]))
                else:
                    np.add.at(beyond.T, which, often * (divergence(none[own], some) - base.T[which]))
        # Terms that both have: their true value in place of the two.
        first = np.flatnonzero(np.diff(pa.compute.rank(terms, tiebreaker="dense").to_numpy().astype(np.int64), prepend=0)) if len(terms) else np.zeros(0, np.int64)
        sizes = np.diff(np.append(first, len(terms)))
        size, start = np.repeat(sizes, sizes), np.repeat(first, sizes)
        mine = np.flatnonzero(place[source] >= 0)
        ends = np.cumsum(size[mine])
        at = 0
        while at < len(mine):
            to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + PAIRS, side="right")))
            g = np.repeat(mine[at:to], size[mine[at:to]])
            h = start[g] + np.arange(len(g)) - np.repeat(np.cumsum(size[mine[at:to]]) - size[mine[at:to]], size[mine[at:to]])
            row, column = place[source[g]], source[h]
            np.add.at(beyond, (row, column), divergence(p[g], p[h]) - divergence(p[g], none[column]) - divergence(none[source[g]], p[h]) + base[row, column])
            at = to
        row, column = np.nonzero(beyond)
        return pa.table({
            "lang": pa.repeat(lang, len(picked) + len(row)), "source": names.take(pa.array(np.concatenate([source[picked], own[row]]))),
            "part": pa.array(["term"] * len(picked) + ["pair"] * len(row), pa.string()),
            "item": pa.concat_arrays([terms.take(pa.array(picked)), names.take(pa.array(column))]),
            "value": np.concatenate([value[order], beyond[row, column]])})

    return compare


def _ranked(rows: DataFrame) -> Column:
    return F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))


def source_divergence(docs: DataFrame, top_terms: int = TOP_TERMS, least_docs: int = LEAST_DOCS) -> DataFrame:
    """How each source of a language differs from the others, and by which terms.

    ``docs`` has ``text``, ``lang`` and ``source``; a null counts as an empty string, and each
    row is a document.  Terms are runs of letters and characters beyond ASCII, A-Z lower-cased.
    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``:

    - part ``pair``: every other source of the language with the divergence from it, 0 where the
      language keeps no term.
    - part ``term``: the ``top_terms`` terms that set the source apart from its whole language.

    The divergence is the chi-squared distance (p - q)^2 / q of smoothed shares, in whole numbers.
    Ranks start at 1 in each source and part, the highest value first, ties in the order of the
    items' bytes.  An empty table gives no rows.
    """
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    kept = cut_lineage(kept_terms(texts, least_docs))
    langs = kept.groupBy("lang").agg(F.sum("n").alias("lang_n"), F.count_if(F.col("nth") == 1).alias("terms"), F.count("*").alias("rows"))
    sums = kept.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    groups = texts.select("lang", "source").distinct()
    totals = groups.groupBy("lang").agg(F.count("*").alias("sources")).join(langs, "lang", "left")
    terms = F.coalesce("terms", F.lit(0))
    sources = cut_lineage(groups.join(sums, ["lang", "source"], "left").join(totals, "lang").select(
        "lang", "source", terms.alias("terms"), (F.coalesce("n", F.lit(0)) + terms).alias("total"), (F.col("lang_n") + terms).alias("lang_total"),
        F.ceil(F.coalesce("rows", F.lit(0)) / SHARD).cast("int").alias("shards"), F.ceil(F.col("sources") / SOURCES).cast("int").alias("parts")))

    # Each shard gets its terms' counts and the totals of all sources of the language.
    shape = sources.groupBy("lang").agg(*[F.first(c).alias(c) for c in ("shards", "parts", "lang_total")])
    part = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("own_part")
    dealt = kept.join(shape, "lang").select(
        *_TERM, "n", "lang_n", "lang_total", F.pmod(F.xxhash64("term"), F.col("shards")).cast("int").alias("shard"), part)
    met = (sources.where("shards > 0").withColumn("part", F.pmod(F.xxhash64("source"), F.col("parts")).cast("int"))
           .withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))).select("lang", "source", "total", "part", "shard", part))
    cell = ["lang", "shard", "own_part"]
    found = cut_lineage(dealt.groupBy(*cell).cogroup(met.groupBy(*cell)).applyInArrow(
        _compared(top_terms), "lang string, source string, part string, item string, value long"))

    beyond = found.where("part = 'pair'").groupBy("lang", "source", "item").agg(F.sum("value").alias("beyond"))
    none = F.when(F.col("terms") > 0, 1 + F.expr(f"{SCALE} div total"))
    own = sources.select("lang", "source", "terms", none.alias("p"))
    other = sources.select("lang", F.col("source").alias("item"), none.alias("q"))
    pairs = own.join(other, "lang").where("source <> item").join(beyond, ["lang", "source", "item"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item",
        F.coalesce(F.expr("terms * ((p - q) * (p - q) div q)") + F.coalesce("beyond", F.lit(0)), F.lit(0)).alias("value"))
    leading = found.where("part = 'term'")
    return pairs.withColumn("rank", _ranked(pairs)).union(
        leading.withColumn("rank", _ranked(leading)).where(F.col("rank") <= top_terms))
