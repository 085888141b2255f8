"""Exact top-k search by inner product with multi-resolution segment statistics.

Vectors are cut into segments, coarsely and finely, and each segment is summed up by
its mean and deviation.  These bound the distance of two vectors from below, and with
their lengths known, their inner product from above.  Pairs whose bound can't reach
the query's tenth best score so far are dropped level by level; exact scores are
computed for the vectors that survive for a query, with one matrix product for
several queries.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomair.llm.common import stored

NEIGHBOURS = 10
SCALE = 1024
#: Segments per vector at each level.
LEVELS = (1, 4, 16)
#: Vectors that one task compares: queries and candidates.
QUERY_BLOCK = 1024
CANDIDATE_BLOCK = 1024
#: Candidates whose pairs with a part of the queries are held at once.
STEP = 512


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of the segments, scaled so that a dot product bounds the vectors' own."""
    parts = np.array_split(vectors, min(segments, max(1, vectors.shape[1])), axis=1)
    return np.column_stack([np.sqrt(p.shape[1]) * x for p in parts for x in (p.mean(axis=1), p.std(axis=1))])


def search_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                 count: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of (query, id, score): the ``count`` best of ``vectors`` for each query, ties to smaller ids.

    Bounds and scores are matrix products.  Most pairs may survive all bounds, and
    copying the vectors of every pair costs many times more than multiplying them.
    """
    levels = [(segment_statistics(queries, n), segment_statistics(vectors, n)) for n in LEVELS]
    reach = np.full(len(queries), -np.inf)
    best = [np.zeros(0, dtype=np.int64)] * 3
    for first in range(0, len(vectors), STEP):
        found = [best]
        for some in range(0, len(queries), STEP // 2):
            rows = slice(some, some + STEP // 2)
            least = reach[rows, None]
            near = np.arange(first, min(first + STEP, len(vectors)))
            pairs = query_ids[rows, None] != ids[None, near]
            for of_query, of_vector in levels:
                pairs &= of_query[rows] @ of_vector[near].T + 1 >= least
                stay = pairs.any(axis=0)
                near, pairs = near[stay], pairs[:, stay]
            score = np.where(pairs, queries[rows] @ vectors[near].T, -np.inf)
            if len(near) > count:  # of these, a query needs its best ``count`` and what ties with the last of them
                least = np.maximum(least, np.partition(score, -count, axis=1)[:, [-count]])
            query, at = np.nonzero(pairs & (score >= least))
            found.append([query + some, ids[near[at]], score[query, at].astype(np.int64)])
        query, near, score = (np.concatenate(c) for c in zip(*found))
        order = np.lexsort((near, -score, query))
        query, near, score = query[order], near[order], score[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        last = place == count - 1
        reach[query[last]] = score[last]
        best = [c[place < count] for c in (query, near, score)]
    return best[0], best[1], best[2]


def nearest_vectors(embeddings: DataFrame, every: int = 100, count: int = NEIGHBOURS) -> DataFrame:
    """``query_id, rank, vec_id, score``: the best ``count`` rows for each query row.

    ``embeddings`` has ``vec_id, embedding``; the rows whose id ``every`` divides are
    the queries, all other rows than its own are a query's candidates.  Components are
    scaled by 1024 and rounded down.  Vectors that are null or hold null or non-finite
    components take no part, and only vectors of one length are compared.  Each block
    of queries meets each block of vectors in a task of its own.
    """
    value = F.col("embedding").cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = stored(embeddings.where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)))
                     .select(F.col("vec_id").cast("long").alias("vec_id"), F.size("embedding").alias("width"),
                             F.transform(value, lambda x: F.floor(SCALE * x).cast("double")).alias("vector")),
                     "scaled-vectors")
    queries = vectors.where(F.col("vec_id") % every == 0)
    blocks, query_blocks = (max(1, -(-t.count() // n)) for t, n in ((vectors, CANDIDATE_BLOCK), (queries, QUERY_BLOCK)))
    mixed = F.xxhash64("vec_id")

    def meet(rows: DataFrame, own: int, own_name: str, others: int, other_name: str) -> DataFrame:
        return rows.withColumn(own_name, F.pmod(mixed, F.lit(own)).cast("int")).withColumn(
            other_name, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    def search(asked: pa.Table, stock: pa.Table) -> pa.Table:
        columns = [pa.array([], pa.int64())] * 3
        if len(asked) and len(stock):
            a, b = (np.array(t.column("vector").combine_chunks().flatten()).reshape(len(t), -1) for t in (asked, stock))
            ids = asked.column("vec_id").to_numpy()
            query, near, score = search_block(a, ids, b, stock.column("vec_id").to_numpy(), count)
            columns = [pa.array(c, pa.int64()) for c in (ids[query], near, score)]
        return pa.table(columns, names=["query_id", "vec_id", "score"])

    keys = ["width", "query_block", "block"]
    found = (meet(queries, query_blocks, "query_block", blocks, "block").groupBy(*keys)
             .cogroup(meet(vectors, blocks, "block", query_blocks, "query_block").groupBy(*keys))
             .applyInArrow(search, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))
