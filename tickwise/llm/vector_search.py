"""Exact nearest vectors by integer inner product, with MaxScore pruning.

The components are the query's terms, and a component's column over a shard of vectors is its
posting list. A term adds at least nothing and at most its bound, once the shard's lowest
possible score is taken off. Terms are taken by falling bound. Those that any competitive
vector needs are essential: their postings are traversed whole. As soon as the remaining ones
together can't lift a vector into the best ``k``, that vector is dropped; the rest are probed
for the vectors that still compete. The shards' best are merged at the end.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STEP = 8


def integer_vector(vector: Column, scale: int = 1024) -> Column:
    """``floor(scale * x)`` of every component; null if the vector or a component is null or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double"))))


def best_in_shard(vectors: np.ndarray, ids: np.ndarray, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best rows but ``own``: highest score first, then smallest id."""
    low, high = np.minimum(query * vectors.min(axis=0), query * vectors.max(axis=0)), np.maximum(query * vectors.min(axis=0), query * vectors.max(axis=0))
    terms = np.argsort(low - high, kind="stable")
    rest = np.append(np.cumsum((high - low)[terms][::-1])[::-1], 0)
    alive = np.flatnonzero(ids != own)
    scores = np.full(len(alive), low.sum())
    for at in range(0, len(terms), STEP):
        step = terms[at : at + STEP]
        scores = scores + vectors[np.ix_(alive, step)] @ query[step] - low[step].sum()
        if len(alive) > k:
            enough = np.partition(scores, len(scores) - k)[len(scores) - k]
            competes = scores + rest[min(at + STEP, len(terms))] >= enough
            alive, scores = alive[competes], scores[competes]
    best = np.lexsort((ids[alive], -scores))[:k]
    return ids[alive[best]], scores[best]


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, k: int = 10, key: str = "vec_id", vector: str = "vector", shard_rows: int = 8192, block_rows: int = 4096
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best of ``vectors`` for every row of ``queries``.

    Both have a ``key`` and an integer ``vector``; rows without one are left out, and missing
    last components count as 0. Rows with the query's own key are no candidates. Equal scores
    go to the smaller key. Queries travel in blocks to the shards, so a task holds one of each.
    """
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).alias("vector")).where("id is not null and vector is not null")
    asked = queries.select(F.col(key).alias("id"), F.col(vector).alias("vector")).where("id is not null and vector is not null")
    shards, blocks = max(1, -(-rows.count() // shard_rows)), max(1, -(-asked.count() // block_rows))
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n: F.pmod(F.xxhash64("id", F.lit(n)), F.lit(n)).cast("int")
    dealt = rows.select("id", "vector", F.lit(False).alias("asks"), own(shards).alias("shard"), spread(blocks).alias("block")).union(
        asked.select("id", "vector", F.lit(True).alias("asks"), spread(shards).alias("shard"), own(blocks).alias("block"))
    )

    def search(group: pd.DataFrame) -> pd.DataFrame:
        width = max(map(len, group["vector"]))
        filled = np.zeros((len(group), width), np.int64)
        for i, values in enumerate(group["vector"]):
            filled[i, : len(values)] = values
        asks, ids = group["asks"].to_numpy(), group["id"].to_numpy()
        pool, names, found = filled[~asks], ids[~asks], []
        if len(pool) and width:
            for query, values in zip(ids[asks], filled[asks]):
                best, scores = best_in_shard(pool, names, values, query, k)
                found.append(pd.DataFrame({"query_id": query, "vec_id": best, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    best = dealt.groupBy("shard", "block").applyInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
