"""Exact top-k search by inner product over an impact-ordered index, a score at a time.

The index keeps, for each component, the vectors sorted by that component's value and cut into segments of similar
value.  For a query, a segment's impact is what it adds to a score beyond the least that its component can add.
Segments of all components are processed by descending impact, each adding one number to the scores of its vectors.

After a number of segments the scores bound what every vector can still reach.  Vectors whose bound stays below the
k-th best assured score are out for certain.  When few are left, these are scored exactly from their components; if
the proof never comes, all segments are processed and the remaining vectors are scored exactly all the same.

Vectors are indexed in blocks of bounded size, and queries come in chunks of bounded size; each pair of a block and a
chunk is one group for Spark.  Vectors that are null or hold a null or non-finite component take no part, nor do rows
without an id.  Vectors of different lengths are not compared.  A query is never its own result, nor are repeated rows
of its id.  Ties go to the smaller id.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 16_384
CHUNK_ROWS = 512
#: Width of a segment in units of a component; scores are exact after the final scoring whatever it is.
SEGMENT_WIDTH = 8
#: Segments between two looks at the bounds, and the share of a block that may be left for exact scoring.
LOOK_EVERY = 128
FEW = 0.01


class ImpactIndex:
    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors.astype(np.int64)
        self.postings: list[np.ndarray] = []
        dimensions, lows = [], []
        for d, values in enumerate(self.vectors.T):
            order = np.argsort(values, kind="stable")
            levels = values[order] // SEGMENT_WIDTH
            starts = np.flatnonzero(np.diff(levels, prepend=levels[0] - 1))
            self.postings += np.split(order, starts[1:])
            dimensions.append(np.full(len(starts), d))
            lows.append(levels[starts] * SEGMENT_WIDTH)
        self.dimension, self.low = np.concatenate(dimensions), np.concatenate(lows)
        self.first = np.searchsorted(self.dimension, np.arange(self.vectors.shape[1]))

    def search(self, query_id: int, query: np.ndarray, k: int) -> list[tuple[int, int]]:
        """Ids and scores of the ``k`` best vectors, best first."""
        others = self.ids != query_id
        members = np.flatnonzero(others & self._possible(query.astype(np.int64), others, k))
        scores = self.vectors[members] @ query.astype(np.int64)
        best = np.lexsort((self.ids[members], -scores))[:k]
        return [(int(self.ids[members[i]]), int(scores[i])) for i in best]

    def _possible(self, query: np.ndarray, others: np.ndarray, k: int) -> np.ndarray:
        """Which vectors may be among the ``k`` best; the rest is proven not to be."""
        weight = query[self.dimension]
        least = np.minimum(weight * self.low, weight * (self.low + SEGMENT_WIDTH - 1))
        impact = least - np.minimum.reduceat(least, self.first)[self.dimension]
        width = int(np.abs(query).sum()) * (SEGMENT_WIDTH - 1)  # what rounding to segments can hide
        order = np.argsort(-impact, kind="stable")
        scores = np.zeros(len(self.ids), np.int64)
        possible = np.ones(len(self.ids), bool)
        if others.sum() <= k:
            return possible
        for begin in range(0, len(order), LOOK_EVERY):
            for segment in order[begin : begin + LOOK_EVERY]:
                scores[self.postings[segment]] += impact[segment]
            rest = order[begin + LOOK_EVERY :]
            to_come = np.zeros(len(self.first), np.int64)
            np.maximum.at(to_come, self.dimension[rest], impact[rest])
            assured = np.partition(scores[others], -k)[-k]
            possible = scores + int(to_come.sum()) + width >= assured
            if possible.sum() <= max(4 * k, FEW * len(scores)):
                break
        return possible


def whole_components(vector: Column, scale: int) -> Column:
    """Each component as floor(scale * x); null where the vector or a component is null or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int")))


def search(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` best vectors for every query: ``query_id, rank, vec_id, score``.

    Both tables have ``vec_id`` and ``vector`` (whole numbers).
    """
    known = lambda rows: rows.where("vec_id is not null and size(vector) > 0")
    vectors, queries = known(vectors), known(queries)
    blocks = -(-vectors.count() // BLOCK_ROWS) or 1
    chunks = -(-queries.count() // CHUNK_ROWS) or 1
    part = lambda n: F.pmod(F.xxhash64("vec_id", F.lit(n)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = vectors.select("vec_id", "vector", part(blocks).alias("block"), every(chunks).alias("chunk"), F.size("vector").alias("length"))
    right = queries.dropDuplicates(["vec_id"]).select("vec_id", "vector", part(chunks).alias("chunk"), every(blocks).alias("block"), F.size("vector").alias("length"))

    def best_of_block(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(asked):
            index = ImpactIndex(rows.vec_id.to_numpy(), np.stack(rows.vector))
            found = [(q, *hit) for q, vector in zip(asked.vec_id, asked.vector) for hit in index.search(q, vector, k)]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")

    keys = ["block", "chunk", "length"]
    hits = left.groupBy(keys).cogroup(right.groupBy(keys)).applyInPandas(best_of_block, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
