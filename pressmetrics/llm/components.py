"""Distributed connected components over an edge table, and joins with narrow id tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressmetrics.session import cut_lineage

SMALL_ROWS = 1_000_000


def join_ids(rows: DataFrame, ids: DataFrame, how: str = "inner") -> DataFrame:
    """Join wide rows with a narrow table on ``doc_id``, without moving the rows if it is small.

    Up to SMALL_ROWS rows of ``ids``, some tens of megabytes, are sent to every executor;
    beyond that, both sides are shuffled.
    """
    ids = cut_lineage(ids)
    return rows.join(F.broadcast(ids) if ids.count() <= SMALL_ROWS else ids, "doc_id", how)


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest id reachable from each node: (id, component_id).

    ``edges`` has two long columns, ``a`` and ``b``, in any direction, with repeats and
    loops allowed; an edge with a null end is ignored.  Nodes without an edge to another
    node aren't returned.

    Each round hangs every node's larger neighbours, then its smaller ones, on the
    smallest node that it knows, until only stars are left: a logarithmic number of rounds
    in practice, each a grouped minimum and a join.  A node with very many neighbours is
    one row of the grouped side, and adaptive execution splits its rows in the join.
    """
    links = cut_lineage(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a <> b and a is not null and b is not null").distinct())
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").select(
            F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                              F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("edge"))
        links = cut_lineage(small.select("edge.*").where("a <> b").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(roots)
