"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

Anchors are linked by spanning trees. An anchor's score with a row differs from its parent's by at
most the length of the edge between them times the row's norm. These bounds tell which rows can
lie in a window of scores that is asked for, and only those are scored again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiloom.session import run_folder

TREE_ANCHORS = 1024
WAVE_TREES = 32      # trees that are broadcast together, on average
BLOCK_ROWS = 2048
FIRST_LOOK = 64      # one row in so many sets the first thresholds

TREE = "ids array<long>, labels array<long>, vectors array<double>, parents array<int>, edges array<double>"
FOUND = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    """Vectors as rows of a matrix; shorter ones end in zeros."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    if (lengths == size).all():
        return values.reshape(-1, size)
    whole = np.zeros((len(vectors), size))
    whole[np.arange(size) < lengths[:, None]] = values
    return whole


def spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shortest links between all vectors: their order, parents first, with the parent's place in
    that order (-1 for the root) and the length of the edge to it."""
    n = len(vectors)
    order, parents, edges = np.zeros(n, np.int64), np.full(n, -1), np.zeros(n)
    nearest, distance = np.zeros(n, np.int64), np.full(n, np.inf)
    left = np.ones(n, bool)
    at = 0
    for place in range(n):
        order[place], left[at] = at, False
        if place:
            parents[place], edges[place] = nearest[at], distance[at]
        apart = np.sqrt(np.square(vectors - vectors[at]).sum(1))
        closer = left & (apart < distance)
        distance[closer], nearest[closer] = apart[closer], place
        at = int(np.argmin(np.where(left, distance, np.inf)))
    return order, parents, edges


class Windows:
    """Score windows of some anchors and the best ``k`` rows found in each so far."""

    def __init__(self, low: np.ndarray, high: np.ndarray, k: int):
        self.low, self.high, self.k = low.copy(), high, k
        self.best: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}

    def overlap(self, anchor: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Whether scores between ``low`` and ``high`` can lie in a window of the anchor."""
        return ((high[:, None] >= self.low[anchor]) & (low[:, None] <= self.high[anchor])).any(1)

    def add(self, anchor: int, ids: np.ndarray, scores: np.ndarray) -> None:
        for w, (low, high) in enumerate(zip(self.low[anchor], self.high[anchor])):
            inside = (scores >= low) & (scores <= high)
            if inside.any():
                known = self.best.get((anchor, w), (ids[:0], scores[:0]))
                both = np.concatenate([known[0], ids[inside]]), np.concatenate([known[1], scores[inside]])
                first = np.lexsort((both[0], -both[1]))[:self.k]
                self.best[anchor, w] = both[0][first], both[1][first]
                if len(first) == self.k:
                    self.low[anchor, w] = both[1][first[-1]]


def search_block(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, tree: dict, first: int, windows: Windows, same: bool) -> None:
    """Add the rows of a block to the windows of a tree's anchors (numbered from ``first``).
    ``same`` asks for rows of the anchor's label, otherwise only others count."""
    norms = np.sqrt(np.square(vectors).sum(1))
    low, high = np.empty((2, len(tree["ids"]), len(ids)))
    for i, (parent, edge) in enumerate(zip(tree["parents"], tree["edges"])):
        wanted = ((labels == tree["labels"][i]) == same) & (ids != tree["ids"][i])
        if parent < 0:
            low[i] = high[i] = vectors @ tree["vectors"][i]
            rows = np.flatnonzero(wanted)
        else:
            margin = edge * norms * (1 + 1e-9) + 1e-3  # room for rounding; scores are integers
            low[i], high[i] = low[parent] - margin, high[parent] + margin
            rows = np.flatnonzero(wanted & windows.overlap(first + i, low[i], high[i]))
            low[i, rows] = high[i, rows] = vectors[rows] @ tree["vectors"][i]
        windows.add(first + i, ids[rows], low[i, rows])


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        low_percent: int = 30, high_percent: int = 90, scale: int = 256) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the nearest rows of other
    labels whose score is between two percentages of the positive one's.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` selects the anchors. A
    score is the inner product of the vectors after each component times ``scale`` is rounded
    down, exact below 2^53. Higher scores come first, ties go to the smaller id. Rows take no part
    if id, label or vector is null, the vector is empty, or a component is null or not finite. Of rows with the same id
    only the first by label and vector counts, and a shorter vector continues with zeros.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``
    and ``negative_score``. Anchors are compared with all rows, a bounded number of them at a
    time, so the rows are read once or twice a turn and never shuffled.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "hard_negatives")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    whole = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * scale).cast("double"))
    (vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding", is_anchor.alias("is_anchor"))
     .filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & F.forall("embedding", finite))
     .groupBy("vec_id").agg(F.min(F.struct("label", whole.alias("vector"), "is_anchor")).alias("row"))
     .select("vec_id", "row.*").write.parquet(f"{folder}/rows"))
    rows = spark.read.parquet(f"{folder}/rows")
    anchors = rows.filter("is_anchor")
    total, size = anchors.count(), rows.agg(F.max(F.size("vector"))).first()[0] or 0

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), TREE_ANCHORS):
                part = batch.slice(at, TREE_ANCHORS)
                matrix = _matrix(part["vector"], size)
                order, parents, edges = spanning_tree(matrix)
                yield pa.RecordBatch.from_pylist([{
                    "ids": part["vec_id"].to_numpy()[order], "labels": part["label"].to_numpy()[order],
                    "vectors": matrix[order].ravel(), "parents": parents.astype(np.int32), "edges": edges}],
                    pa.schema([("ids", pa.list_(pa.int64())), ("labels", pa.list_(pa.int64())), ("vectors", pa.list_(pa.float64())),
                               ("parents", pa.list_(pa.int32())), ("edges", pa.list_(pa.float64()))]))

    # Anchors of one label tend to be close, so they share trees; a large label fills several.
    (anchors.repartitionByRange(max(1, total // TREE_ANCHORS), "label", "vec_id").sortWithinPartitions("label", "vec_id")
     .select("vec_id", "label", "vector").mapInArrow(plant, TREE).write.parquet(f"{folder}/trees"))

    def search(part: DataFrame, trees, of: np.ndarray, scores: np.ndarray, low: np.ndarray, high: np.ndarray, k: int, same: bool) -> DataFrame:
        """The best ``k`` rows in each window, of each task's rows and then of all."""
        given = spark.sparkContext.broadcast((trees, of, scores, low, high))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            trees, of, scores, low, high = given.value
            windows = Windows(low, high, k)
            for batch in batches:
                for at in range(0, len(batch), BLOCK_ROWS):
                    block = batch.slice(at, BLOCK_ROWS)
                    ids, labels, matrix = block["vec_id"].to_numpy(), block["label"].to_numpy(), _matrix(block["vector"], size)
                    first = 0
                    for tree in trees:
                        search_block(ids, labels, matrix, tree, first, windows, same)
                        first += len(tree["ids"])
            anchor_ids = np.concatenate([tree["ids"] for tree in trees])
            for (anchor, w), (ids, found) in windows.best.items():
                n = len(ids)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (
                    np.full(n, anchor_ids[anchor]), np.full(n, of[anchor, w]), np.full(n, scores[anchor, w]), ids, found.astype(np.int64))],
                    ["anchor_id", "positive_id", "positive_score", "vec_id", "score"])

        order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
        return (part.select("vec_id", "label", "vector").mapInArrow(run, FOUND)
                .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k))

    def best(trees, of, scores, low, high, k: int, same: bool) -> DataFrame:
        """As ``search`` on all rows, after a look at a few of them. The k-th best of these is no
        better than that of all, so tasks need not return anything below it."""
        place = {int(a): i for i, a in enumerate(np.concatenate([tree["ids"] for tree in trees]))}
        column = [{int(p): w for w, p in enumerate(ids)} for ids in of]
        low = low.copy()
        few = rows.filter(F.pmod(F.xxhash64("vec_id"), F.lit(FIRST_LOOK)) == 0).coalesce(spark.sparkContext.defaultParallelism)
        for r in search(few, trees, of, scores, low, high, k, same).filter(F.col("rank") == k).collect():
            i = place[r.anchor_id]
            low[i, column[i][r.positive_id]] = r.score
        return search(rows, trees, of, scores, low, high, k, same)

    planted = spark.read.parquet(f"{folder}/trees")
    waves = -(-planted.count() // WAVE_TREES)
    for turn in range(waves):
        wave = planted.filter(F.pmod(F.xxhash64(F.col("ids")[0]), F.lit(waves)) == turn).collect()
        if not wave:
            continue
        trees = [{name: np.array(tree[name]) for name in ("ids", "labels", "parents", "edges")}
                 | {"vectors": np.array(tree["vectors"]).reshape(-1, size)} for tree in wave]
        anchor_ids = np.concatenate([tree["ids"] for tree in trees])
        n, none = len(anchor_ids), np.zeros((len(anchor_ids), 1), np.int64)
        of, scores = np.full((n, positives), -1), np.zeros((n, positives), np.int64)
        low, high = np.full((n, positives), np.inf), np.full((n, positives), -np.inf)
        place = {int(a): i for i, a in enumerate(anchor_ids)}
        for r in best(trees, none, none, np.full((n, 1), -np.inf), np.full((n, 1), np.inf), positives, True).collect():
            at = place[r.anchor_id], r.rank - 1
            of[at], scores[at] = r.vec_id, r.score
            low[at], high[at] = -(-low_percent * r.score // 100), high_percent * r.score // 100
        best(trees, of, scores, low, high, negatives, False).write.mode("append").parquet(f"{folder}/found")
    found = spark.read.schema(FOUND + ", rank int").parquet(f"{folder}/found") if total else spark.createDataFrame([], FOUND + ", rank int")
    return found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
