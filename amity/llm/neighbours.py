"""Approximate nearest neighbours by multi-index hashing.

Vectors become short binary codes: a rotation, learned on a bounded sample, turns
them so that the signs of the coordinates keep as much as possible.  Codes are
split into substrings, each with an index of its own.  If two codes differ in at
most r bits, one of m substrings differs in at most r / m bits, so looking up
all nearby values of every substring finds every code within r.  These are
ranked by their exact inner products.

The radius comes from the sample too: so many bits lie between the sample's
vectors and their true neighbours.  Where neighbours are far apart, as in noisy
data, the radius is wide and many codes are ranked; where they are close, few.

The index is dealt out over tasks in blocks, and so are the queries.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from amity.sources import store

SAMPLE = 20_000         # rows the rotation and radius are learned from
BITS = 64
SUBSTRINGS = 4
FOUND = 0.98            # share of the sample's true neighbours within the radius
INDEX_BLOCK = 10_000    # vectors in one task's index
QUERY_BLOCK = 20_000
_POP16 = np.array([bin(i).count("1") for i in range(1 << 16)], np.uint8)


@dataclass
class Coder:
    """Turns vectors into codes.  ``longest`` is the largest norm in the table."""

    longest: float
    mean: np.ndarray
    rotation: np.ndarray
    radius: int = BITS

    def lifted(self, vectors: np.ndarray, query: bool) -> np.ndarray:
        """One more coordinate gives all stored vectors the same norm, so the largest inner product is the smallest angle."""
        scaled = vectors / self.longest
        norms = (scaled ** 2).sum(1)
        if query:
            return np.c_[scaled / np.sqrt(norms)[:, None], np.zeros(len(scaled))]
        return np.c_[scaled, np.sqrt(np.maximum(0, 1 - norms))]

    def codes(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """Each code as SUBSTRINGS numbers of 16 bits."""
        signs = (self.lifted(vectors, query) - self.mean) @ self.rotation > 0
        return np.packbits(signs, axis=1).view(np.uint16)


def distances(codes: np.ndarray, code: np.ndarray) -> np.ndarray:
    return _POP16[codes ^ code].sum(1, dtype=np.int64)


def fit(sample: np.ndarray, longest: float, neighbours: int) -> Coder:
    """Learn rotation and radius: principal directions, then turns that bring coordinates close to their signs."""
    random = np.random.default_rng(3)
    coder = Coder(longest, np.zeros(sample.shape[1] + 1), np.zeros((0, 0)))
    lifted = coder.lifted(sample, False)
    coder.mean = lifted.mean(0)
    centred = lifted - coder.mean
    directions = np.linalg.svd(centred.T @ centred)[0][:, :BITS]
    if directions.shape[1] < BITS:      # fewer dimensions than bits: random directions for the rest
        directions = np.c_[directions, random.normal(size=(len(directions), BITS - directions.shape[1])) / np.sqrt(len(directions))]
    flat = centred @ directions
    turn = np.linalg.qr(random.normal(size=(BITS, BITS)))[0]
    for _ in range(30):
        left, _, right = np.linalg.svd(np.sign(flat @ turn).T @ flat)
        turn = (left @ right).T
    coder.rotation = directions @ turn
    codes, bits = coder.codes(sample), []
    asked = np.arange(0, len(sample), max(1, len(sample) // 500))
    for i, code in zip(asked, coder.codes(sample[asked], query=True)):
        nearness = sample @ sample[i]
        nearness[i] = -np.inf
        best = np.argpartition(-nearness, min(neighbours, len(sample) - 1))[:neighbours]
        bits.append(distances(codes[best], code))
    coder.radius = int(np.quantile(np.concatenate(bits), FOUND)) if len(sample) > 1 else BITS
    return coder


class MultiIndex:
    """An index for each 16-bit substring: rows in order of its value, and where each value begins."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.rows = [np.argsort(c, kind="stable") for c in codes.T]
        self.begin = [np.searchsorted(c[r], np.arange((1 << 16) + 1)) for c, r in zip(codes.T, self.rows)]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Every row whose code differs from ``code`` in at most ``radius`` bits."""
        near = np.zeros(len(self.codes), bool)
        values = np.arange(1 << 16)
        for part, rows, begin in zip(code, self.rows, self.begin):
            probes = values[_POP16[values ^ part] <= radius // SUBSTRINGS]
            sizes = begin[probes + 1] - begin[probes]
            probes, sizes = probes[sizes > 0], sizes[sizes > 0]
            near[rows[np.repeat(begin[probes] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]] = True
        rows = np.flatnonzero(near)
        return rows[distances(self.codes[rows], code) <= radius]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    return values.flatten().to_numpy().reshape(len(column), -1)


def usable(vector: Column) -> Column:
    """Neither null nor zero, and all components finite."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(sound & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(vectors: DataFrame, is_query: Column, neighbours: int = 20) -> DataFrame:
    """The vectors with the largest inner product for every query row, found among all other rows.

    Takes ``vec_id`` (unique) and ``embedding``; other columns are ignored.
    Returns ``query_id, rank`` (from 1)``, vec_id, score``, ties in order of
    ``vec_id``.  Vectors that are null, zero, or hold a null or non-finite
    component take no part, nor do rows without an id.
    """
    work = store.new_workspace(vectors.sparkSession, "neighbours")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"),
                          F.coalesce(is_query, F.lit(False)).alias("asks")).where("vec_id is not null").where(usable(F.col("embedding")))
    # Of equal vectors a result can hold only the smallest ids, and one may be the query's own.
    alike = Window.partitionBy("embedding").orderBy("vec_id")
    index = store.store_table(
        rows.withColumn("turn", F.row_number().over(alike)).where(F.col("turn") <= neighbours + 1).select("vec_id", "embedding"), f"{work}/index")
    asked = rows.where("asks").select("vec_id", "embedding")

    width = index.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    schema = "query_id long, vec_id long, score double"
    if width is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    index, asked = (t.where(F.size("embedding") == width.n) for t in (index, asked))
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x))
    about = index.agg(F.max(norm).alias("longest"), F.count("*").alias("n")).first()
    sample = index.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("embedding").toArrow()
    coder = fit(_matrix(sample.column("embedding")), about.longest, neighbours)

    index_blocks, query_blocks = about.n // INDEX_BLOCK + 1, asked.count() // QUERY_BLOCK + 1
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = index.select("vec_id", "embedding", block(index_blocks).alias("held"), every(query_blocks).alias("asking"))
    asking = asked.select("vec_id", "embedding", every(index_blocks).alias("held"), block(query_blocks).alias("asking"))

    def search(held: pa.Table, asking: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if held.num_rows and asking.num_rows:
            ids, vectors = held.column("vec_id").to_numpy(), _matrix(held.column("embedding"))
            queries = _matrix(asking.column("embedding"))
            multi_index = MultiIndex(coder.codes(vectors))
            for own, query, code in zip(asking.column("vec_id").to_pylist(), queries, coder.codes(queries, query=True)):
                rows = multi_index.within(code, coder.radius)
                rows = rows[ids[rows] != own]
                if len(rows) < neighbours:      # a lonely query: rank the whole block
                    rows = np.flatnonzero(ids != own)
                scores = (vectors[rows] * query).sum(1)
                best = np.lexsort((ids[rows], -scores))[:neighbours]
                found.append((np.full(len(best), own), ids[rows[best]], scores[best]))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    blocks = ("held", "asking")
    found = dealt.groupBy(*blocks).cogroup(asking.groupBy(*blocks)).applyInArrow(search, schema)
    nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= neighbours) \
        .select("query_id", "rank", "vec_id", "score")
