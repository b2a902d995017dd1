"""Shards of equal row counts along a Hilbert curve over several metadata dimensions.

Each dimension is quantised at its quantiles, strings by their whole value, and the cell of a
row gets its place on the Hilbert curve.  Runs of the curve become shards, so each shard covers
a compact region and its files have narrow value ranges in every dimension, which readers can
prune by.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pressmetrics.session import cut_lineage


BITS = 5          # each dimension is cut at its 32-quantiles
SUB_CELLS = 1024  # rows of one cell are numbered in so many groups


def curve_steps(dims: int) -> list[int]:
    """The transition table of the Hilbert curve: for state * 2**dims + octant, next state * 2**dims + digit.

    A state is the entry corner and the direction of a sub-cube, as entry * dims + direction.
    """
    full = (1 << dims) - 1

    def turned(x: int, by: int) -> int:
        by %= dims
        return (x << by | x >> (dims - by)) & full

    def trailing_ones(x: int) -> int:
        return (~x & (x + 1)).bit_length() - 1

    table = []
    for state in range((1 << dims) * dims):
        entry, direction = divmod(state, dims)
        for octant in range(1 << dims):
            code = turned(octant ^ entry, -(direction + 1))
            digit = code
            for shift in range(1, dims):
                digit ^= code >> shift
            corner = max(0, 2 * ((digit - 1) // 2))
            axis = 0 if digit == 0 else trailing_ones(digit if digit % 2 else digit - 1) % dims
            next_entry = entry ^ turned(corner ^ corner >> 1, direction + 1)
            next_state = next_entry * dims + (direction + axis + 1) % dims
            table.append(next_state << dims | digit)
    return table


def hilbert_index(cells: list[Column], bits: int) -> Column:
    """Place on the Hilbert curve of a cell given by one integer of ``bits`` bits per dimension."""
    dims = len(cells)
    steps = F.array(*[F.lit(x) for x in curve_steps(dims)])
    octants = F.array(*[
        sum((F.shiftright(c.cast("int"), level).bitwiseAND(1) * (1 << i) for i, c in enumerate(cells)), F.lit(0))
        for level in reversed(range(bits))])

    def step(at: Column, octant: Column) -> Column:
        to = F.get(steps, at["state"] * (1 << dims) + octant)
        return F.struct(F.shiftright(to, dims).alias("state"),
                        (at["place"] * (1 << dims) + to.bitwiseAND((1 << dims) - 1)).cast("long").alias("place"))

    start = F.struct(F.lit(0).alias("state"), F.lit(0).cast("long").alias("place"))
    return F.aggregate(octants, start, step, lambda at: at["place"])


def string_cuts(rows: DataFrame, name: str, bits: int) -> list[str]:
    """The first string of each cell but the lowest, where cells follow the rank of whole strings.

    A string's rank is the middle of its rows among all in order, so frequent strings lie far
    apart.  An empty cell has the first string of the next one.  Ranks are summed by ranges.
    """
    counts = cut_lineage(rows.where(F.col(name).isNotNull()).groupBy(F.col(name).alias("value")).agg(F.count("*").alias("n"))
                         .repartitionByRange("value").withColumn("range", F.spark_partition_id()))
    ranges = counts.groupBy("range").agg(F.sum("n").alias("rows")).orderBy("range").collect()
    total = sum(r["rows"] for r in ranges)
    if not total:
        return []
    earlier, before = {}, 0
    for r in ranges:
        earlier[r["range"]], before = before, before + r["rows"]
    offset = F.get(F.array(*[F.lit(earlier.get(i, 0)).cast("long") for i in range(max(earlier) + 1)]), F.col("range"))
    middle = 2 * (offset + F.sum("n").over(Window.partitionBy("range").orderBy("value"))) - F.col("n")
    cells = counts.withColumn("cell", F.floor(middle * (1 << bits) / (2 * total)))
    firsts = {r["cell"]: r["first"] for r in cells.groupBy("cell").agg(F.min("value").alias("first")).collect()}
    return [firsts[min(c for c in firsts if c >= i)] for i in range(1, max(firsts) + 1)]


def cuts_below(value: Column, cuts: list[float]) -> Column:
    """How many of the cuts are smaller than the value; none are smaller than null."""
    return F.size(F.filter(F.array(*[F.lit(float(x)) for x in cuts]).cast("array<double>"), lambda x: x < value))


def cuts_reached(value: Column, cuts: list[str]) -> Column:
    """How many of the cuts the string has reached; null reaches none."""
    return F.size(F.filter(F.array(*[F.lit(x) for x in cuts]).cast("array<string>"), lambda x: x <= value))


def hilbert_shards(docs: DataFrame, dimensions: list[str], shards: int = 8, bits: int = BITS) -> DataFrame:
    """Assign every document to one of ``shards`` runs of a Hilbert curve.

    ``docs`` has ``doc_id`` (long), ``text`` and the ``dimensions`` (strings or numbers;
    ``n_bytes`` stands for the text's UTF-8 length).  Returns ``doc_id``, ``n_bytes``,
    ``text_crc32``, ``curve`` (place on the curve), ``shard`` (from 0) and ``slot`` (place
    in the shard, without gaps from 0).

    Shards differ by one row at most.  A null text has no bytes; a null dimension comes
    before all values.  Within a cell rows are ordered by a hash of doc_id, then doc_id;
    equal rows are interchangeable.  An empty table gives an empty result.

    Rows are numbered in small groups whose offsets come from their counts, so a cell that
    holds most of the table is spread over many tasks.  Texts are read once and not shuffled.
    """
    text = F.col("text").cast("string")
    kinds = dict(docs.dtypes) | {"n_bytes": "bigint"}
    sized = docs.withColumn("n_bytes", F.coalesce(F.octet_length(text), F.lit(0)).cast("long"))
    rows = cut_lineage(sized.select(
        F.col("doc_id").cast("long").alias("doc_id"), "n_bytes", F.coalesce(F.crc32(text), F.lit(0)).alias("text_crc32"),
        *[F.col(d).cast("string" if kinds[d] == "string" else "double").alias(f"d{i}") for i, d in enumerate(dimensions)]))

    at = [i / (1 << bits) for i in range(1, 1 << bits)]
    numbers = [f"d{i}" for i, d in enumerate(dimensions) if kinds[d] != "string"]
    total, *quantiles = rows.agg(F.count("*"), *[F.percentile_approx(d, at, 10_000) for d in numbers]).first()
    cuts = dict(zip(numbers, quantiles, strict=True))
    cells = [cuts_below(F.col(d), cuts[d] or []) if d in cuts else cuts_reached(F.col(d), string_cuts(rows, d, bits))
             for d in (f"d{i}" for i in range(len(dimensions)))]
    placed = rows.select("doc_id", "n_bytes", "text_crc32", hilbert_index(cells, bits).alias("curve"),
                         F.pmod(F.xxhash64("doc_id"), F.lit(SUB_CELLS)).alias("sub"))

    counts = placed.groupBy("curve", "sub").agg(F.count("*").alias("n"))
    before = Window.partitionBy("curve").orderBy("sub").rowsBetween(Window.unboundedPreceding, -1)
    inner = counts.select("curve", "sub", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("inner"))
    # One row per occupied cell, of which there are 2 ** (bits * dimensions) at most.
    earlier = Window.orderBy("curve").rowsBetween(Window.unboundedPreceding, -1)
    outer = placed.groupBy("curve").agg(F.count("*").alias("n")).select(
        "curve", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("outer"))
    offsets = inner.join(outer, "curve").select("curve", "sub", (F.col("inner") + F.col("outer")).alias("offset"))

    order = Window.partitionBy("curve", "sub").orderBy("doc_id", "n_bytes", "text_crc32")
    numbered = (placed.withColumn("nth", F.row_number().over(order)).join(offsets, ["curve", "sub"])
                .withColumn("place", F.col("offset") + F.col("nth") - 1))
    shard = F.floor(F.expr(f"place * {shards} div {max(total, 1)}"))
    start = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return (numbered.withColumn("shard", shard.cast("int")).withColumn("slot", F.col("place") - start)
            .select("doc_id", "n_bytes", "text_crc32", "curve", "shard", "slot"))
