"""Exact top-k search by inner product with MaxScore pruning."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FIRST_TERMS = 8  # strongest terms of a query, used to find a first threshold


def quantised(vector: Column, scale: int = 256) -> Column:
    """Whole-number weights: floor(``scale`` * x) of each component, or null where one isn't finite."""
    weights = F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("double"))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(vector.isNotNull() & finite, weights)


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Rows of numbers; shorter ones end in zeros, as terms that a vector lacks add nothing."""
    array = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    sizes = array.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    width = int(sizes.max(initial=0))
    result = np.zeros((len(sizes), width))
    result[np.arange(width) < sizes[:, None]] = array.flatten().to_numpy(zero_copy_only=False)
    return result


def max_score(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray,
              k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query, ids and scores of its ``k`` best rows, without rows of the query's own id.

    ``rows`` are held by term, as postings. A term's bound is the most that it can add to a score.
    Terms are taken by falling bound. Those whose bounds together stay below the k-th best score
    known are not essential: rows are found through the essential terms, and the other terms are
    looked up only for rows that can still reach that score.
    """
    width = max(queries.shape[1], rows.shape[1])
    queries, rows = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (queries, rows))
    order = np.argsort(ids, kind="stable")
    ids, postings = ids[order], np.ascontiguousarray(rows[order].T)
    high, low = postings.max(axis=1), postings.min(axis=1)
    for query, own in zip(queries, query_ids, strict=True):
        bound = np.maximum(np.maximum(query * high, query * low), 0)
        terms = np.argsort(-bound, kind="stable")
        rest = np.append(np.cumsum(bound[terms][::-1])[::-1], 0.0)  # rest[i]: what terms from i on can add
        score = query[terms[:FIRST_TERMS]] @ postings[terms[:FIRST_TERMS]]
        score[ids == own] = -np.inf
        there = min(k, int(np.isfinite(score).sum()))
        if not there:
            continue
        best = np.argpartition(-score, there - 1)[:there]
        threshold = (query @ postings[:, best]).min() if there == k else -np.inf
        essential = max(FIRST_TERMS, int(np.searchsorted(-rest, -threshold, side="right")))
        more = terms[FIRST_TERMS:essential]
        score += query[more] @ postings[more]
        alive = np.flatnonzero((score + rest[min(essential, width)] >= threshold) & (ids != own))
        others = terms[essential:]
        total = score[alive] + query[others] @ postings[others][:, alive]
        first = np.argsort(-total, kind="stable")[:k]
        yield own, ids[alive[first]], total[first]


def search(vectors: DataFrame, queries: DataFrame, k: int = 5, rows_per_block: int = 2048,
           queries_per_block: int = 512) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each row of ``queries``.

    Both have ``vec_id`` and ``weights`` (whole numbers as doubles). Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``; ties go to the smaller id. A query's own id is never
    found. Null ids or weights take no part; vectors may differ in length. Every block of queries meets every block of
    rows in a task of its own, and blocks keep their size as tables grow. Each sends on ``k`` rows for a query.
    """
    sides = []
    for side, size in ((queries, queries_per_block), (vectors, rows_per_block)):
        kept = side.where("vec_id IS NOT NULL AND weights IS NOT NULL").select(F.col("vec_id").cast("long"), "weights")
        sides.append((kept, max(1, -(-kept.count() // size))))
    (asked, query_blocks), (held, row_blocks) = sides

    def block(count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    asked = asked.withColumn("q", block(query_blocks)).withColumn("r", every(row_blocks))
    held = held.withColumn("r", block(row_blocks)).withColumn("q", every(query_blocks))

    def best(some: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if len(some) and len(rows):
            found = list(max_score(_matrix(some["weights"]), some["vec_id"].to_numpy(), _matrix(rows["weights"]),
                                   rows["vec_id"].to_numpy(), k))
        own = np.repeat(np.array([q for q, _, _ in found], np.int64), [len(i) for _, i, _ in found])
        ids = np.concatenate([i for _, i, _ in found] or [np.zeros(0, np.int64)])
        scores = np.concatenate([s for _, _, s in found] or [np.zeros(0)]).astype(np.int64)
        return pa.table({"query_id": own, "vec_id": ids, "score": scores})

    found = (asked.groupBy("q", "r").cogroup(held.groupBy("q", "r"))
             .applyInArrow(best, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
