"""Approximate nearest neighbours by multi-index hashing.

Vectors become binary codes: the signs after rotations that are learned so that the signs lose
little. A code is split into substrings, each with an index of its own. Two codes within
Hamming distance r agree up to r / parts in at least one substring, so looking up all near
substrings finds every code within r. Those codes are ranked by exact cosine.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTS = 4  # substrings of 64 bits


def learn_rotations(sample: np.ndarray, rotations: int = 4, steps: int = 20) -> np.ndarray:
    """Rotations whose signs are close to the rotated unit vectors, side by side."""
    size, found = sample.shape[1], []
    for seed in range(rotations):
        turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]
        for _ in range(steps if len(sample) else 0):
            u, _, v = np.linalg.svd(sample.T @ np.sign(sample @ turn))
            turn = u @ v
        found.append(turn)
    return np.hstack(found)


def codes_of(vectors: np.ndarray, turn: np.ndarray) -> np.ndarray:
    """Binary codes as ``PARTS`` or more 64-bit substrings per vector."""
    bits = np.packbits(vectors @ turn > 0, axis=1)
    return np.pad(bits, ((0, 0), (0, -bits.shape[1] % 8))).view(np.uint64)


class SubstringIndex:
    """Rows by each substring of their codes."""

    def __init__(self, codes: np.ndarray):
        self.codes, self.tables = codes, []
        for part in codes.T:
            order = np.argsort(part, kind="stable")
            values, starts = np.unique(part[order], return_index=True)
            self.tables.append((values, order, np.append(starts, len(part))))

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All rows whose codes differ from ``code`` in at most ``radius`` bits."""
        seen = np.zeros(len(self.codes), bool)
        for part, (values, order, ends) in zip(code, self.tables):
            near = np.flatnonzero(np.bitwise_count(values ^ part) <= radius // len(code))
            if len(near) == len(values):
                seen[:] = True
            elif len(values) == len(order):
                seen[order[near]] = True
            else:
                for i in near.tolist():
                    seen[order[ends[i]:ends[i + 1]]] = True
        rows = np.flatnonzero(seen)
        return rows[np.bitwise_count(self.codes[rows] ^ code).sum(1, dtype=np.int64) <= radius]


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 turn: np.ndarray, k: int, share: float) -> list[tuple[int, int, float]]:
    """The k nearest rows of a block for each query: (query, row, cosine). The radius grows
    until at least ``share`` of the block, and 20 k rows, are found."""
    sizes, query_sizes = np.sqrt(np.square(vectors).sum(1)), np.sqrt(np.square(queries).sum(1))
    index = SubstringIndex(codes_of(vectors / sizes[:, None], turn))
    codes = codes_of(queries / query_sizes[:, None], turn)
    least, radius, found = min(len(ids), max(20 * k, int(share * len(ids))) + 1), turn.shape[1] * 2 // 5, []
    for i, code in enumerate(codes):
        r = radius
        while len(rows := index.within(code, r)) < least:
            r += len(code)
        rows = rows[ids[rows] != query_ids[i]]
        cosine = (vectors[rows] * queries[i]).sum(1) / (sizes[rows] * query_sizes[i])
        best = np.lexsort((ids[rows], -cosine))[:k]
        found += zip([int(query_ids[i])] * len(best), ids[rows[best]].tolist(), cosine[best].tolist())
    return found


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, share: float = 0.03,
                       sample_rows: int = 8192, block_rows: int = 16384) -> DataFrame:
    """The ``k`` nearest rows by cosine for every row that ``is_query`` selects.

    ``vectors`` has ``vec_id`` and ``embedding``. Null vectors, zero vectors, those with null or
    non-finite components, those without an id and those of another length than most take no
    part. Returns ``query_id``, ``rank`` (from 1, ties to the smaller id), ``vec_id`` and
    ``score``. A repeated row counts once. Rotations are learned on ``sample_rows`` vectors; the
    index holds every row, in blocks of about ``block_rows`` that are searched one by one.
    """
    spark = vectors.sparkSession
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = (vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), is_query.alias("is_query"))
            .filter(F.col("vec_id").isNotNull() & F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0)))
    sizes = rows.groupBy(F.size("embedding").alias("size")).agg(F.count(F.lit(1)).alias("n"), F.count_if("is_query").alias("queries")) \
        .orderBy(F.desc("n"), "size").limit(1).collect()
    schema = "query_id long, vec_id long, score double"
    if not sizes:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size, total, queries = sizes[0]
    rows = rows.filter(F.size("embedding") == size)
    sample = np.array([r[0] for r in rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("embedding").collect()])
    turn = spark.sparkContext.broadcast(learn_rotations(sample / np.linalg.norm(sample, axis=1, keepdims=True), max(1, -(-256 // size))))

    # Every block of the index meets every block of queries, in one task of bounded size.
    blocks = max(-(-total // block_rows), min(spark.sparkContext.defaultParallelism, total // 1000 + 1))
    query_blocks = -(-max(queries, 1) // block_rows)
    block_of = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    index = rows.select("vec_id", "embedding", block_of(blocks).alias("block"), every(query_blocks).alias("query_block"))
    asked = rows.filter("is_query").select("vec_id", "embedding", every(blocks).alias("block"), block_of(query_blocks).alias("query_block"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        columns = lambda t: (t["vec_id"].to_numpy(), t["embedding"].combine_chunks().flatten().to_numpy().reshape(-1, size))
        found = search_block(*columns(left), *columns(right), turn.value, k, share) if len(left) and len(right) else []
        query, row, score = zip(*found) if found else ((), (), ())
        return pa.table({"query_id": pa.array(query, pa.int64()), "vec_id": pa.array(row, pa.int64()), "score": pa.array(score, pa.float64())})

    found = index.groupBy("block", "query_block").cogroup(asked.groupBy("block", "query_block")).applyInArrow(search, schema)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
