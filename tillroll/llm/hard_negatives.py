"""Exact mining of hard negatives: rows of other labels that score nearly as high as an anchor's best of its own label.

Anchors come in chunks and candidates in blocks; each pair of them is one group for Spark, whose scores are a product of
two integer matrices.  Strassen's scheme makes it from seven products of half the size instead of eight, with odd sides
padded by zeros, and as only integers are added and multiplied, scores are exact.  Every tile has a small heap of its best
rows for each question, and heaps of several tiles and blocks merge into one of the same size.

The first pass finds each anchor's positives, its best rows of the same label.  Their scores set the windows in which the
second pass looks for negatives: from ``LEAST_SHARE`` percent of a positive's score up to the score itself.  A positive with
a negative score has an empty window.

Rows without an id, label or vector take no part.  Of rows that repeat an id one counts, that of the least label and vector,
and a row is never its own anchor's result.  Ties go to the smaller id.  Vectors of different lengths are not compared, and an
empty table has no result.  Scores have to fit into 64 bits; sums on the way to them need not.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from heapq import merge

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 8192
CHUNK_ROWS = 4096
#: Anchors and candidates whose scores are held at once.
TILE = (256, 4096)
#: Matrices with a side of at most so many are multiplied directly.
SMALL_SIDE = 16
LEAST_SHARE = 80

Heap = list[tuple[int, int]]  # (negated score, id) in ascending order, which is the best first
_FOUND = ["anchor_id", "positive_score", "vec_id", "score"]


def whole_vector(vector: Column, scale: int) -> Column:
    """Each component as floor(scale * x); null where the vector or a component is null or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` for integer matrices of any shape, by Strassen's recursion."""
    (rows, inner), columns = a.shape, b.shape[1]
    if min(rows, inner, columns) <= SMALL_SIDE:
        return a @ b
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    i, j, k = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    (a11, a12), (a21, a22) = (a[:i, :j], a[:i, j:]), (a[i:, :j], a[i:, j:])
    (b11, b12), (b21, b22) = (b[:j, :k], b[:j, k:]), (b[j:, :k], b[j:, k:])
    both = product(a11 + a22, b11 + b22)
    lower, right = product(a21 + a22, b11), product(a11, b12 - b22)
    left, upper = product(a22, b21 - b11), product(a11 + a12, b22)
    found = np.empty((2 * i, 2 * k), np.int64)
    found[:i, :k] = both + left - upper + product(a12 - a22, b21 + b22)
    found[:i, k:] = right + upper
    found[i:, :k] = lower + left
    found[i:, k:] = both - lower + right + product(a21 - a11, b11 + b12)
    return found[:rows, :columns]


def best(scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray, k: int) -> Heap:
    """The ``k`` best of the ``allowed`` rows; ``ids`` ascend."""
    at = np.flatnonzero(allowed)
    if len(at) > k:
        at = at[scores[at] >= np.partition(scores[at], -k)[-k]]
    at = at[np.argsort(-scores[at], kind="stable")[:k]]
    return [(-int(scores[i]), int(ids[i])) for i in at]


def merged(a: Heap, b: Heap, k: int) -> Heap:
    """The ``k`` best entries of two heaps, best first."""
    return list(itertools.islice(merge(a, b), k))


def _rows(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids in ascending order without repeats, their labels and vectors, and which rows of ``table`` they are."""
    ids, labels = table["vec_id"].to_numpy(), table["label"].to_numpy()
    vectors = table["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    order = np.lexsort((*vectors.T[::-1], labels, ids))
    order = order[np.diff(ids[order], prepend=ids[order][:1] - 1) != 0]
    return ids[order], labels[order], vectors[order], order


def _best_by_anchor(rows: DataFrame, anchors: DataFrame, k: int) -> DataFrame:
    """``anchor_id, positive_score, vec_id, score, rank``: the ``k`` best rows for each question that an anchor asks.

    Anchors with a column ``limits`` ask for rows of other labels below each of these scores, and for rows of their own
    label if it is null.
    """
    blocks = -(-rows.count() // BLOCK_ROWS) or 1
    chunks = -(-anchors.count() // CHUNK_ROWS) or 1
    part = lambda n: F.pmod(F.xxhash64("vec_id", F.lit(n)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    placed = rows.withColumns({"block": part(blocks), "size": F.size("vector")}).withColumn("chunk", every(chunks))
    asked = anchors.withColumns({"chunk": part(chunks), "size": F.size("vector")}).withColumn("block", every(blocks))

    def search(candidates: pa.Table, asking: pa.Table) -> pa.Table:
        heaps: dict[tuple[int, int | None], Heap] = defaultdict(list)
        if candidates.num_rows and asking.num_rows:
            ids, labels, vectors, _ = _rows(candidates)
            anchor_ids, anchor_labels, anchor_vectors, order = _rows(asking)
            limits = [asking["limits"][int(i)].as_py() or [None] for i in order]
            for row, column in itertools.product(range(0, len(anchor_ids), TILE[0]), range(0, len(ids), TILE[1])):
                tile = slice(column, column + TILE[1])
                scores = product(anchor_vectors[row : row + TILE[0]], vectors[tile].T)
                for i, found in enumerate(scores, row):
                    same_label = labels[tile] == anchor_labels[i]
                    for limit in limits[i]:
                        if limit is None:
                            allowed = same_label & (ids[tile] != anchor_ids[i])
                        else:
                            allowed = ~same_label & (found <= limit) & (100 * found >= LEAST_SHARE * limit)
                        heap = heaps[int(anchor_ids[i]), limit]
                        heap[:] = merged(heap, best(found, ids[tile], allowed, k), k)
        hits = [(anchor, limit, i, -s) for (anchor, limit), heap in heaps.items() for s, i in heap]
        return pa.table([pa.array(x, pa.int64()) for x in (zip(*hits) if hits else [[]] * 4)], _FOUND)

    keys = ["block", "chunk", "size"]
    asked = asked.toDF(*asked.columns)  # columns of its own, as both sides stem from the same rows
    schema = ", ".join(f"{name} long" for name in _FOUND)
    hits = placed.groupBy(keys).cogroup(asked.groupBy(keys)).applyInArrow(search, schema)
    order = Window.partitionBy("anchor_id", "positive_score").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(vectors: DataFrame, is_anchor: Column, k: int = 5) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for every anchor.

    ``vectors`` has ``vec_id``, ``label`` and ``vector`` (whole numbers).  Every anchor has up to ``k`` positives, and each
    of these up to ``k`` negatives.
    """
    rows = vectors.where("vec_id is not null and label is not null and size(vector) > 0").select(
        *(F.col(name).cast(kind) for name, kind in (("vec_id", "long"), ("label", "long"), ("vector", "array<long>"))))
    anchors = rows.where(is_anchor)
    positives = _best_by_anchor(rows, anchors.withColumn("limits", F.lit(None).cast("array<long>")), k)
    positives = positives.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()
    limits = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("positive_score").alias("limits"))
    negatives = _best_by_anchor(rows, anchors.join(limits, "vec_id"), k)
    return positives.join(negatives, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
