"""Exact nearest neighbours by inner product, with a pivot table to rule candidates out.

Vectors are rounded to integers, so scores are exact. Each vector keeps its distances to a set of
pivots. By the triangle inequality the largest difference between a query's and a candidate's pivot
distances is a lower bound on their distance, which together with their lengths gives an upper bound
on the inner product. Candidates are scored in the order of that bound, and the search of a query
stops once no bound left can reach its k-th best score.

Queries meet the table in blocks: a task holds one block of queries and one block of candidates, and
returns at most k rows per query.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.llm.corpus import scan

SCALE = 256
PIVOTS = 32
QUERY_BLOCK = 2048
ROW_BLOCK = 8192
#: Candidates that a query scores between two looks at its stopping rule.
STEP = 256

_PARTIAL = "query_id long, vec_id long, score long"


def usable(df: DataFrame, vector: str = "embedding", scale: int = SCALE) -> DataFrame:
    """Rows whose vector is not null and has only finite components, as integers floor(scale * x)."""
    wide = F.transform(F.col(vector), lambda x: x.cast("double"))
    # Not a number compares as the largest value of all, so two bounds catch it too.
    finite = F.forall(wide, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return df.where(F.col(vector).isNotNull()).where(finite).withColumn(
        vector, F.transform(wide, lambda x: F.floor(x * scale).cast("long")))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.int64)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of integer rows, by floating point where that is exact."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < 2**53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


def _distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(((rows[:, None, :].astype(np.float64) - pivots[None]) ** 2).sum(axis=2))


def search_block(queries: pd.DataFrame, rows: pd.DataFrame, k: int,
                 step: int = STEP) -> pd.DataFrame:
    """The k best rows of one block for each query of another, ties to the smaller id.

    Both frames have vec_id, embedding and pivots, the distances to the pivots.
    """
    q, x = _matrix(queries["embedding"]), _matrix(rows["embedding"])
    q_id, x_id = queries["vec_id"].to_numpy(), rows["vec_id"].to_numpy()
    q_far, x_far = np.stack(queries["pivots"].to_numpy()), np.stack(rows["pivots"].to_numpy())
    q_norm, x_norm = ((m.astype(np.float64) ** 2).sum(axis=1) for m in (q, x))
    found = []
    for i in range(len(q)):
        apart = np.abs(x_far - q_far[i]).max(axis=1) if x_far.shape[1] else 0.0
        bound = (q_norm[i] + x_norm - apart * apart) / 2
        bound += 1 + 1e-9 * (q_norm[i] + x_norm)  # covers the rounding of the distances
        bound[x_id == q_id[i]] = -np.inf
        order = np.argsort(-bound)[:np.count_nonzero(x_id != q_id[i])]
        ids, scores, at, size = np.empty(0, np.int64), np.empty(0, np.int64), 0, step
        while at < len(order) and (len(ids) < k or bound[order[at]] >= scores[-1]):
            chunk = order[at:at + size]
            ids = np.concatenate([ids, x_id[chunk]])
            scores = np.concatenate([scores, _products(q[i:i + 1], x[chunk])[0]])
            best = np.lexsort((ids, -scores))[:k]
            ids, scores, at, size = ids[best], scores[best], at + size, 2 * size
        found.append(pd.DataFrame({"query_id": q_id[i], "vec_id": ids, "score": scores}))
    return pd.concat(found) if found else pd.DataFrame(
        {c: np.empty(0, np.int64) for c in ("query_id", "vec_id", "score")})


def top_k(queries: DataFrame, rows: DataFrame, k: int = 5, pivots: int = PIVOTS,
          query_block: int = QUERY_BLOCK, row_block: int = ROW_BLOCK) -> DataFrame:
    """Each query's k best rows by inner product: query_id, rank (from 1), vec_id and score.

    Both inputs have vec_id and embedding, an array of integers (see ``usable``). A query never finds
    rows with its own id. Only vectors of equal length are compared. Ties go to the smaller vec_id; a
    query with fewer than k candidates gets them all, and one with none has no rows. Repeated rows
    are one row, and rows with a null id take no part. An empty input gives an empty result.
    """
    rows, queries = (df.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
                     .where("vec_id is not null").distinct() for df in (rows, queries))
    chosen = [np.array(r[0], dtype=np.float64) for r in
              rows.orderBy(F.xxhash64("vec_id"), "embedding").select("embedding").limit(pivots).collect()]

    def measure(batches):
        for batch in batches:
            far = []
            for vector in batch["embedding"]:
                own = [p for p in chosen if len(p) == len(vector)]
                far.append(_distances(np.asarray(vector)[None], np.stack(own))[0] if own else
                           np.empty(0))
            yield batch.assign(pivots=far)

    def blocks(df: DataFrame, size: int) -> tuple[DataFrame, int]:
        n = max(1, -(-df.count() // size))
        return df.mapInPandas(measure, "vec_id long, embedding array<long>, pivots array<double>") \
            .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")) \
            .withColumn("size", F.size("embedding")), n

    (left, n_left), (right, n_right) = blocks(queries, query_block), blocks(rows, row_block)
    # Every query block meets every row block; a task holds one of each.
    left = left.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(n_right - 1))))
    right = right.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(n_left - 1))))
    partial = left.groupBy("size", "block", "other").cogroup(
        right.groupBy("size", "other", "block")).applyInPandas(
        lambda a, b: search_block(a, b, k) if len(a) and len(b) else
        pd.DataFrame(columns=["query_id", "vec_id", "score"]), _PARTIAL)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return partial.distinct().withColumn("rank", F.row_number().over(best)).where(
        F.col("rank") <= k).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id",
                                   "score")


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches among all embeddings for every fiftieth vector id."""
    rows = usable(scan(spark, data_dir, "embeddings").select("vec_id", "embedding"))
    return top_k(rows.where("vec_id % 50 = 0"), rows)
