"""Exact top-k inner products by a three-phase uniform threshold.

A vector is cut into slices of components, and a score is the sum of its
slices' scores. Queries and rows are dealt into blocks, and each pair of blocks
is one group, which compares a few hundred queries with a few thousand rows at a
time, so its memory depends neither on the table's size nor on the pairs:

1. Every group gathers, for each query and slice, the rows with the highest
   slice scores. Their full scores give each query a safe cutoff: its k-th best
   score so far, which no result can fall below.
2. With the cutoff, every group collects the entries that may still count: a
   row whose full score reaches the cutoff has a slice score of at least the
   cutoff divided by the number of slices.
3. Those entries' upper bounds are checked, and the rest is scored in full.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boxstar.session import materialize
from boxstar.sources.tables import read_table

#: Slices of a vector, and rows and queries that are compared at once.
SLICES, ROWS_AT_ONCE, QUERIES_AT_ONCE = 4, 4096, 256
#: Components that a block of rows or queries holds, about; each vector is sent once
#: for every block of the other side.
ROW_BLOCK, QUERY_BLOCK = 2**22, 2**20
#: Small tables have up to so many blocks of at least so many rows, to be compared in parallel.
SPREAD, LEAST_ROWS = 16, 4096
LONG = np.iinfo(np.int64)


def integer_vectors(vectors: DataFrame, scale: float = 64.0) -> DataFrame:
    """``(vec_id, vector)`` with ``floor(scale * x)`` of each component.

    Leaves out null ids, null vectors and vectors with a null or non-finite
    component; equal rows count once.
    """
    good = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & good)
            .select(F.col("vec_id").cast("long").alias("vec_id"),
                    F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector")).distinct())


def block_pairs(vectors: DataFrame, is_query: Column) -> tuple[DataFrame, DataFrame]:
    """Queries and rows, each repeated for the blocks of the other side that it meets.

    Vectors of one length are dealt into blocks by a hash.
    """
    length = F.size("vector").alias("length")
    width = F.greatest("length", F.lit(1))
    rows = F.least(ROW_BLOCK / width, F.greatest(F.lit(LEAST_ROWS), F.col("n") / SPREAD))
    sizes = (vectors.groupBy(length).agg(F.count(F.lit(1)).alias("n"), F.count_if(is_query).alias("queries"))
             .where("queries > 0")
             .select("length", F.ceil(F.col("n") / rows).alias("row_blocks"),
                     F.ceil(F.col("queries") * width / QUERY_BLOCK).alias("query_blocks")))
    # One row for each length of vectors.
    sized = vectors.select("*", length).join(F.broadcast(sizes), "length")

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        # Both sides hold the queries: new columns keep them apart.
        return side.select(*[F.col(c).alias(c) for c in ("length", "vec_id", "vector")],
                           F.pmod(F.xxhash64("vec_id", "vector"), F.col(f"{own}_blocks")).alias(f"{own}_block"),
                           F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1)).alias(f"{other}_block"))

    return dealt(sized.where(is_query), "query", "row"), dealt(sized, "row", "query")


def _matrix(table: pa.Table) -> np.ndarray:
    values = table["vector"].combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def number_kind(queries: np.ndarray, rows: np.ndarray) -> type:
    """The fastest type that holds every inner product of these integers exactly."""
    largest = 1.0
    for side in (queries, rows):
        largest *= max(1.0, float(side.max(initial=0)), -float(side.min(initial=0)))
    largest *= max(1, queries.shape[1])
    return np.float32 if largest < 2**24 else float if largest < 2**53 else object


def slice_scores(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Slice scores: ``[slice, query, row]``."""
    cuts = np.array_split(np.arange(queries.shape[1]), min(SLICES, max(1, queries.shape[1])))
    return np.stack([queries[:, c] @ rows[:, c].T for c in cuts])


def local_lists(parts: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """``(query, row)`` of the ``k`` highest slice scores in every slice."""
    n = parts.shape[2]
    best = np.argpartition(parts, max(0, n - k), axis=2)[:, :, -k:] if n > k else np.broadcast_to(np.arange(n), parts.shape)
    query = np.broadcast_to(np.arange(parts.shape[1])[None, :, None], best.shape)
    pairs = np.unique(query.ravel().astype(np.int64) * n + best.ravel())
    return pairs // n, pairs % n


def reaching(parts: np.ndarray, cutoff: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(query, row)`` of all entries that reach their query's cutoff."""
    least = cutoff.astype(parts.dtype)[:, None]
    share = (cutoff // len(parts)).astype(parts.dtype)[:, None]
    most = sum(np.maximum(p, share) for p in parts)  # what isn't seen lies below the share
    query, row = np.nonzero((parts.max(axis=0) >= share) & (most >= least))
    reached = sum(p[query, row] for p in parts) >= least[query, 0]
    return query[reached], row[reached]


def best_of(found: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best entries of each query."""
    found = found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return found.drop_duplicates().groupby("query_id").head(k)


def _score(k: int, gathering: bool):
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])

    def run(query_side: pa.Table, row_side: pa.Table) -> pa.Table:
        if not len(query_side) or not len(row_side):
            return schema.empty_table()
        queries, rows = _matrix(query_side), _matrix(row_side)
        kind = number_kind(queries, rows)
        queries, rows = queries.astype(kind), rows.astype(kind)
        query_ids, row_ids = query_side["vec_id"].to_numpy(), row_side["vec_id"].to_numpy()
        cutoffs = None if gathering else query_side["cutoff"].to_numpy()
        done = []
        for i in range(0, len(queries), QUERIES_AT_ONCE):
            some, found = slice(i, i + QUERIES_AT_ONCE), []
            for j in range(0, len(rows), ROWS_AT_ONCE):
                parts = slice_scores(queries[some], rows[j:j + ROWS_AT_ONCE])
                q, r = local_lists(parts, k + 1) if gathering else reaching(parts, cutoffs[some])
                query_id, vec_id = query_ids[some][q], row_ids[j:j + ROWS_AT_ONCE][r]
                score = np.clip(sum(p[q, r] for p in parts), LONG.min, LONG.max).astype(np.int64)
                entries = pd.DataFrame({"query_id": query_id, "vec_id": vec_id, "score": score})
                found.append(best_of(entries[query_id != vec_id], k))
            done.append(best_of(pd.concat(found), k))
        return pa.Table.from_pandas(pd.concat(done), schema=schema, preserve_index=False)
    return run


def top_k(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` highest inner products of
    every query with all other rows, ties to the smaller ``vec_id``.

    ``vectors`` has ``vec_id`` and an integer array ``vector``; ``is_query``
    picks the queries. Only vectors of one length are compared. A query with
    fewer than ``k`` other rows gets them all. Different vectors under one id
    all take part, but never as their own id's results.
    """
    vectors = materialize(vectors, "vectors")
    queries, rows = block_pairs(vectors, is_query)
    pair, result = ["length", "query_block", "row_block"], "query_id long, vec_id long, score long"
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def best(queries: DataFrame, gathering: bool) -> DataFrame:
        scored = queries.groupBy(*pair).cogroup(rows.groupBy(*pair)).applyInArrow(_score(k, gathering), result)
        return scored.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    cutoffs = best(queries, True).where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("cutoff"))
    limited = queries.join(cutoffs, "vec_id", "left").withColumn("cutoff", F.coalesce("cutoff", F.lit(LONG.min)))
    return best(limited, False).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector of the whole ``embeddings`` table."""
    vectors = integer_vectors(read_table(spark, data_dir, "embeddings"))
    return top_k(vectors, F.col("vec_id") % 20 == 0)
