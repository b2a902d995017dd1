"""Comparing the members of groups of any size: large groups are split over many tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEMBERS = 2048  # about so many members of a group meet as many others in one cell


def with_cells(rows: DataFrame, key: str, member: str, members: int = MEMBERS) -> DataFrame:
    """The rows with ``part``, ``low`` and ``high``, once for each cell that they belong to.

    A group is cut into parts of about ``members`` rows, and each two parts, and each part
    with itself, meet in one cell.  So every two members of a group meet once: in the cell
    (low, high) of their parts.  A group within the bound is one cell.
    """
    parts = rows.groupBy(key).agg(F.ceil(F.count("*") / members).cast("int").alias("parts"))
    placed = rows.join(parts, key).withColumn("part", F.pmod(F.xxhash64(member), F.col("parts")).cast("int"))
    cells = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda x: F.struct(
        F.least(x, F.col("part")).alias("low"), F.greatest(x, F.col("part")).alias("high")))
    return placed.withColumn("cell", F.explode(cells)).select(*rows.columns, "part", "cell.low", "cell.high")


def in_cells(rows: DataFrame, key: str, member: str, members: int = MEMBERS) -> DataFrame:
    """The rows of :func:`with_cells`, dealt by (key, low, high) and sorted by it."""
    return with_cells(rows, key, member, members).repartition(key, "low", "high").sortWithinPartitions(key, "low", "high")


def cells(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each cell with two members or more, from the output of :func:`in_cells`."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        marks = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in (key, "low", "high")])
        cuts = [0, *(np.flatnonzero((marks[:, 1:] != marks[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            mark = tuple(marks[:, start].tolist())
            if mark != last:
                if sum(x.num_rows for x in held) > 1:
                    yield pa.Table.from_batches(held)
                held, last = [], mark
            held.append(batch.slice(start, end - start))
    if sum(x.num_rows for x in held) > 1:
        yield pa.Table.from_batches(held)


def to_meet(cell: pa.Table) -> np.ndarray:
    """Which members (row, column) of a cell are to be compared: each two once in the whole group."""
    part = cell.column("part").to_numpy()
    if cell.column("low")[0] == cell.column("high")[0]:
        return np.tri(len(part), k=-1, dtype=bool)
    return (part[:, None] > part[None, :])


def fixed_rows(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """A binary column whose values are equally long, as a matrix with a row for each."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)
