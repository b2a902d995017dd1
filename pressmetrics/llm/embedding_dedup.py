"""Near-duplicate vectors by locality-sensitive filters on the sphere.

A filter is a direction; a vector passes it when it lies in the spherical cap around it.
Similar vectors pass common filters.  The filters form product codes: each filter is one random
direction in one half of the dimensions joined with one in the other half, so the filters
that a vector passes are listed from two short sorted lists, without trying them all.  Vectors
are rotated at random first, so it doesn't matter which of their dimensions hold their length.
Vectors that meet in a filter are first compared by short sketches, the signs of a few random
products.  Only those with a like sketch in some filter are fetched and compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressmetrics.llm.components import connected_components
from pressmetrics.llm.groups import cells, fixed_rows, in_cells, to_meet
from pressmetrics.llm.vector_search import usable_vector
from pressmetrics.session import cut_lineage

COSINE = 0.95
SHARED = 20     # filters that two vectors at the threshold share on average
TOGETHER = 64   # vectors that meet in a filter on average
CODES = 16      # product codes, each with halves of its own; a pair that is unlucky in one has the others
SIGNS = 128     # bits of a sketch
LEAST_LENGTH = 16  # shorter vectors are filled up with zeros, as few dimensions hold few directions


def cap_share(least: float, cosine: float, length: int) -> float:
    """The share of all directions whose product with both of two unit vectors is ``least`` or more.

    ``cosine`` is that of the two vectors; at 1 this is the share of a single cap.  Exact for
    directions that are spread evenly over the sphere: their projection onto the plane of the
    two vectors is longer than r with probability (1 - r^2)^(length / 2 - 1).
    """
    between = math.acos(max(-1.0, min(1.0, cosine))) / 2
    steps = 2000
    angle = between + (np.arange(steps) + 0.5) * (math.pi / 2 - between) / steps
    beyond = np.maximum(0, 1 - (least / np.cos(angle)) ** 2) ** (length / 2 - 1)
    return float(beyond.mean() * (math.pi / 2 - between) / math.pi)


class ProductCode:
    """Random filters for vectors of one length, in a number that follows the table.

    Two vectors at the threshold share SHARED filters on average, whatever the length and the
    number of vectors.
    """

    def __init__(self, length: int, vectors: int, cosine: float = COSINE, seed: int = 5):
        vectors = max(vectors, 8 * TOGETHER)
        full = max(length, LEAST_LENGTH)
        low, high = 0.0, 1.0
        for _ in range(40):
            self.least = (low + high) / 2
            low, high = (self.least, high) if cap_share(self.least, 1, full) > TOGETHER / vectors else (low, self.least)
        self.size = math.ceil(math.sqrt(SHARED / cap_share(self.least, cosine, full) / CODES))
        random = np.random.default_rng([seed, length])
        turn = np.linalg.qr(random.standard_normal((full, full)))[0][:, :length]
        halves = [np.split(random.permutation(full), [full // 2]) for _ in range(CODES)]
        self.parts = [np.concatenate([self._directions(random, len(half[side])) @ turn[half[side]] for half in halves])
                      for side in (0, 1)]
        self.signs = random.standard_normal((SIGNS, length))

    def _directions(self, random: np.random.Generator, length: int) -> np.ndarray:
        made = random.standard_normal((self.size, length))
        return made / np.linalg.norm(made, axis=1, keepdims=True) / math.sqrt(2)

    def passed(self, unit: np.ndarray) -> np.ndarray:
        """The numbers of all filters within whose cap a unit vector lies."""
        left, right = ((part @ unit).reshape(CODES, self.size) for part in self.parts)
        order = np.argsort(-right, axis=1)
        # Products are between -1 and 1, so steps of 4 keep the sorted lists of the codes apart.
        apart = 4.0 * np.arange(CODES)[:, None]
        ends = np.searchsorted((apart - np.take_along_axis(right, order, axis=1)).ravel(), (apart + left - self.least).ravel(), side="right")
        begins = np.repeat(np.arange(CODES) * self.size, self.size)
        fits = ends - begins
        first = np.repeat(np.arange(CODES * self.size), fits)
        nth = np.arange(len(first)) - np.repeat(np.cumsum(fits) - fits, fits)
        return np.sort(first * self.size + order.ravel()[begins[first] + nth])


def _units(vectors: np.ndarray) -> np.ndarray:
    """Each row at length 1."""
    scaled = vectors.astype(np.float64)
    scaled /= np.abs(scaled).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def most_apart(cosine: float) -> int:
    """The most signs in which sketches of two vectors at ``cosine`` differ, but for one pair in 10^8 or so."""
    share = math.acos(max(-1.0, min(1.0, cosine))) / math.pi
    return math.ceil(SIGNS * share + 6 * math.sqrt(SIGNS * share * (1 - share)) + 1)


def _listed(vectors: int, cosine: float, kind: type):
    """A row for each filter that a vector passes, with the vector's sketch."""
    codes: dict[int, ProductCode] = {}

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                rows = batch.slice(at, 2000)
                filters, sketches = [], []
                for values in rows.column("embedding"):
                    given = values.values.to_numpy(zero_copy_only=False).astype(kind)
                    if len(given) not in codes:
                        codes[len(given)] = ProductCode(len(given), vectors, cosine)
                    code, unit = codes[len(given)], _units(given[None])[0]
                    filters.append(code.passed(unit) + (len(given) << 44))
                    sketches.append(np.packbits(code.signs @ unit > 0).tobytes())
                times = [len(x) for x in filters]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(rows.column("rep").to_numpy(), times), pa.int64()), pa.array(np.concatenate(filters), pa.int64()),
                     pa.array(sketches, pa.binary()).take(pa.array(np.repeat(np.arange(len(times)), times)))],
                    names=["rep", "filter", "sketch"])

    return decode


def _alike(cosine: float):
    """The members of a cell with a like sketch in it."""
    most = most_apart(cosine)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in cells(batches, "filter"):
            sketch = fixed_rows(cell.column("sketch"), np.uint64)
            apart = sum(np.bitwise_count(column[:, None] ^ column[None, :]).astype(np.int16) for column in sketch.T)
            near = (apart <= most) & to_meet(cell)
            some = near.any(axis=0) | near.any(axis=1)
            if some.any():
                yield pa.RecordBatch.from_arrays([x.filter(pa.array(some)).combine_chunks() for x in (cell.column("rep"), cell.column("filter"))],
                                                 names=["rep", "filter"])

    return find


def _met_before(lists: list[np.ndarray]) -> np.ndarray:
    """Which members also share one of the smaller filters listed, where their pair is counted."""
    met = np.zeros((len(lists), len(lists)), bool)
    member = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    number = np.concatenate(lists)
    names, column, count = np.unique(number, return_inverse=True, return_counts=True)
    common = np.flatnonzero(count > 1)
    for at in range(0, len(common), 2048):
        some = common[at : at + 2048]
        place = np.full(len(names), -1)
        place[some] = np.arange(len(some))
        there = place[column] >= 0
        table = np.zeros((len(lists), len(some)), np.float32)
        table[member[there], place[column[there]]] = 1
        met |= table @ table.T > 0
    return met


def _linked(cosine: float, kind: type):
    """For each member of a cell: linked copies of others, and the smallest id of its cluster there."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in cells(batches, "filter"):
            vectors = cell.column("embedding").combine_chunks()
            units = _units(vectors.flatten().to_numpy().astype(kind).reshape(len(vectors), -1))
            near = (units @ units.T >= cosine) & to_meet(cell)
            if not near.any():
                continue
            near |= near.T
            some = np.flatnonzero(near.any(axis=0))
            near = near[np.ix_(some, some)]
            ids, copies = (cell.column(c).to_numpy()[some] for c in ("rep", "copies"))
            lists = [cell.column("smaller")[int(i)].values.to_numpy() for i in some]
            counted = near & ~_met_before(lists)
            low = ids.copy()
            while True:
                reached = np.minimum(low, np.where(near, low[None, :], np.iinfo(np.int64).max).min(axis=1))
                if (reached == low).all():
                    break
                low = reached
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(low), pa.array(counted @ copies)], names=["a", "b", "n"])

    return link


def near_duplicate_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Links between vectors with a cosine of ``cosine`` or more: one row per vector.

    ``vectors`` has ``vec_id`` (long, unique) and ``embedding`` (array of numbers).  Returns
    ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (the smallest
    vec_id reachable by links, the own one included) and ``kept`` (whether that is the own
    one).  Vectors that are null, empty, zero or hold null or non-finite components link
    with nothing, nor do vectors of different lengths.

    No reported link is below the threshold.  A pair is found when it shares a filter: at the
    threshold all but a few in a thousand do, in tables of any size, and more alike pairs share
    more.  Equal vectors are one row with a count while filters are joined, and pairs are counted
    where they meet and never written out.
    """
    given = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    usable = given.where(usable_vector(F.col("embedding")) & F.exists("embedding", lambda x: x != 0))
    kind = np.float32 if dict(given.dtypes)["embedding"] == "array<float>" else np.float64
    classes = cut_lineage(usable.groupBy("embedding").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies")))
    made = cut_lineage(classes.repartition("rep").mapInArrow(_listed(classes.count(), cosine, kind), "rep long, filter long, sketch binary"))
    alike = in_cells(made, "filter", "rep").mapInArrow(_alike(cosine), "rep long, filter long")
    # The vectors go only to filters where they may have a partner, with the smaller ones of these.
    filters = cut_lineage(alike.groupBy("rep").agg(F.array_sort(F.collect_set("filter")).alias("filters")))
    packed = classes.join(filters, "rep").select("rep", "copies", "embedding", "filters", F.posexplode("filters").alias("nth", "filter"))
    sent = packed.select("rep", "copies", "filter", "embedding", F.slice("filters", F.lit(1), F.col("nth")).alias("smaller"))
    met = cut_lineage(in_cells(sent, "filter", "rep").mapInArrow(_linked(cosine, kind), "a long, b long, n long"))
    links = met.groupBy(F.col("a").alias("rep")).agg(F.sum("n").alias("n"))
    groups = connected_components(met.select("a", "b")).withColumnRenamed("id", "rep")
    placed = (classes.join(links, "rep", "left").join(groups, "rep", "left")
              .select("embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component_id", "rep").alias("component_id")))
    found = usable.join(placed, "embedding").select("vec_id", "n_links", "component_id")
    return given.select("vec_id").join(found, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"))
