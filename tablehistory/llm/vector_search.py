"""Approximate nearest neighbours by cosine with a permutation index.

A few vectors serve as pivots.  Every vector is represented by the order in which it sees its
nearest pivots, and each pivot has an inverted file with its place in the order of every vector.
Vectors that are near each other see the pivots in a similar order, so a query first ranks all
vectors by the footrule distance of these orders, read from the files of its own nearest pivots,
and then compares itself exactly with the best share of them.

Queries and vectors are cut into blocks of bounded size.  Every block of vectors has an index of its own, and
each pair of blocks is searched by itself, so neither side passes through the driver or a single task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablehistory.llm.block_pairs import for_block_pairs

#: Pivots, how many of them an order holds, and the share of vectors that is compared exactly.  At the default
#: values, recall is 0.99 or more on vectors of 64 independent components.
PIVOTS, NEAREST, SHARE = 512, 128, 0.25
#: The fewest vectors of a block that are compared exactly.
AT_LEAST = 256
#: Vectors this near in footrule distance, as a share of the greatest one, are all compared, however many they are.
CLOSE = 0.15
#: The greatest cosine between two pivots.
APART = 0.8

USABLE = "vector is not null and exists(vector, x -> x <> 0) and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors as rows of a matrix in double precision, scaled to length 1."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    values = values / np.abs(values).max(1, keepdims=True)
    return values / np.sqrt((values * values).sum(1, keepdims=True))


def choose_pivots(vectors: DataFrame, different: int) -> np.ndarray:
    """Up to ``PIVOTS`` of about ``different`` different vectors, from a sample four times as large, chosen by hash.

    None is within ``APART`` of another, or a group of near copies would take many places in every order.
    """
    share = 4 * PIVOTS / max(different, 1)
    hashed = vectors.withColumn("hash", F.xxhash64("vector")).where(F.pmod("hash", F.lit(1_000_003)) <= share * 1_000_003)
    sample = matrix(hashed.groupBy("hash").agg(F.first("vector").alias("vector")).orderBy("hash").toArrow()["vector"].combine_chunks())
    free = np.ones(len(sample), bool)
    chosen = []
    for i, vector in enumerate(sample):
        if free[i] and len(chosen) < PIVOTS:
            chosen.append(vector)
            free &= sample @ vector < APART
    return np.array(chosen)


def pivot_order(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The nearest pivots of each vector, nearest first."""
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :NEAREST]


def inverted_files(order: np.ndarray, pivots: int) -> np.ndarray:
    """For each pivot, its place in the order of every vector; ``NEAREST`` where the vector does not list it."""
    files = np.full((pivots, len(order)), NEAREST, np.int16)
    files[order, np.arange(len(order))[:, None]] = np.arange(order.shape[1], dtype=np.int16)
    return files


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest vectors found for each query: query_id, rank, vec_id, score.

    Both inputs have columns id and vector, and a query never finds the row with its own id.
    Vectors that are null, zero, not finite or of another length than most pivots take no part.
    Ties go to the smaller id; equal vectors have equal orders and are compared together.
    """
    spark = vectors.sparkSession
    vectors, queries = (x.select("id", "vector").where(USABLE) for x in (vectors, queries))
    different = F.approx_count_distinct(F.xxhash64("vector")).alias("different")
    length = vectors.groupBy(F.size("vector").alias("n")).agg(F.count("*").alias("count"), different).orderBy(F.desc("count"), "n").first()
    if not length:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    vectors, queries = (x.where(F.size("vector") == length["n"]) for x in (vectors, queries))
    shared_pivots = spark.sparkContext.broadcast(choose_pivots(vectors, length["different"]))

    def search(asked: pa.Table, block: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(asked) and len(block):
            pivots, ids = shared_pivots.value, block["id"].to_numpy()
            queries, known = (matrix(x["vector"].combine_chunks()) for x in (asked, block))
            files, orders = inverted_files(pivot_order(known, pivots), len(pivots)), pivot_order(queries, pivots)
            places = np.arange(orders.shape[1], dtype=np.int16)[:, None]
            compared = min(len(ids), max(AT_LEAST, int(SHARE * len(ids))))
            least = orders.shape[1] * (orders.shape[1] - 1) // 2  # the sum below for two equal orders
            for query, vector, order in zip(asked["id"].to_numpy(), queries, orders):
                listed = files[order]
                # Pivots that only the vector lists add what these leave of its constant total.
                footrule = (np.abs(listed - places) + listed).sum(0, dtype=np.int32)
                limit = max(np.partition(footrule, compared - 1)[compared - 1], least + CLOSE * 2 * (least + len(order)))
                near = np.flatnonzero(footrule <= limit)
                near = near[ids[near] != query]
                found.append((np.full(min(k, len(near)), query), *best(ids[near], known[near], vector, k)))
        return pa.table([pa.array(np.concatenate(x)) for x in zip(*found)], ["query_id", "vec_id", "score"])

    sized = [x.withColumn("length", F.size("vector")) for x in (queries, vectors)]
    found = for_block_pairs(*sized, ["length"], search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def best(ids: np.ndarray, vectors: np.ndarray, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids and cosines of the ``k`` vectors nearest to a query, ties to smaller ids.

    A matrix product may round equal vectors differently, so those near the top are summed again
    row by row, which gives equal vectors equal cosines.
    """
    rough = vectors @ query
    if len(ids) > k:
        good = np.flatnonzero(rough >= np.partition(rough, len(rough) - k)[len(rough) - k] - 1e-9)
        ids, vectors = ids[good], vectors[good]
    score = (vectors * query).sum(1)
    order = np.lexsort((ids, -score))[:k]
    return ids[order], score[order]


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding among all others."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest(vectors, vectors.where(F.col("id") % 50 == 0))
