"""Scoring texts with a hidden Markov language model.

States follow each other by a transition table and emit spelling classes; within a class a
word's probability comes from its count in the training documents. Baum-Welch trains the
states: every pass runs forward and backward over all training documents, tasks add up expected
counts, and the sums (one row per class) give the next tables. A text's likelihood is exact,
from the scaled forward recursion over its whole length.

Word counts stay distributed. Words that make up at least one in ``HEAVY`` training tokens, of
which there are at most ``HEAVY``, are sent to all tasks; the others are joined by a shuffle in
which no word can be hot.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiloom.llm.words import Words, text_chunks
from kpiloom.session import run_folder

STATES, CLASSES = 8, 16384
HEAVY = 100_000
LONGEST_RUN = 1 << 16  # tokens of a text that are handled at once


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and class of each token, lower-cased, and the bounds of each text's tokens. Every
    text closes with an end token."""
    words.lower()
    n = len(words.offsets) - 1
    bounds = words.bounds + np.arange(n + 1)
    hashes, classes = np.zeros(bounds[-1], np.uint64), np.zeros(bounds[-1], np.int64)
    inner = np.ones(bounds[-1], bool)
    inner[bounds[1:] - 1] = False
    hashes[inner] = words.hashes() | np.uint64(1)
    classes[inner] = words.suffix_classes(CLASSES)
    return hashes, classes, bounds


class Batch:
    """Token sequences laid out by time step, longest first, so each step is one slice."""

    def __init__(self, classes: np.ndarray, starts: np.ndarray, sizes: np.ndarray):
        order = np.argsort(-sizes, kind="stable")
        longest = int(sizes.max(initial=0))
        self.order = order
        self.active = np.searchsorted(-sizes[order], -np.arange(longest), "left")
        self.first = np.concatenate([[0], np.cumsum(self.active)])
        rank = np.repeat(np.arange(len(order)), sizes[order])
        step = np.arange(len(rank)) - np.repeat(np.cumsum(sizes[order]) - sizes[order], sizes[order])
        self.classes = np.empty(len(rank), np.int64)
        self.classes[self.first[step] + rank] = classes[np.repeat(starts[order], sizes[order]) + step]

    def forward(self, initial: np.ndarray, move: np.ndarray, emit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scaled state probabilities and the scale of every token."""
        alpha = emit[self.classes]
        scale = np.empty(len(alpha))
        before = initial
        for t, n in enumerate(self.active):
            now = alpha[self.first[t]:self.first[t] + n]
            now *= before[:n] if t == 0 else before[:n] @ move
            total = now.sum(1)
            now /= total[:, None]
            scale[self.first[t]:self.first[t] + n] = total
            before = now
        return alpha, scale

    def expected(self, initial: np.ndarray, move: np.ndarray, emit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected starts, transitions, and state weights of every token."""
        alpha, scale = self.forward(np.tile(initial, (len(self.order), 1)), move, emit)
        weight, moves, later = alpha.copy(), np.zeros((STATES, STATES)), None
        beta = np.ones((0, STATES))
        for t in range(len(self.active) - 1, -1, -1):
            a, n = self.first[t], self.active[t]
            here = np.ones((n, STATES))
            if later is not None:
                m = len(later)
                moves += alpha[a:a + m].T @ later
                here[:m] = later @ move.T
            weight[a:a + n] *= here
            later = here * emit[self.classes[a:a + n]] / scale[a:a + n, None]
        return weight[:self.active[0]].sum(0), moves * move, weight


def _first_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slightly different emissions for each state, and states that tend to stay."""
    noise = np.random.default_rng(7).normal(size=(CLASSES, STATES))
    emit = np.exp(noise * 0.5)
    move = np.full((STATES, STATES), 0.05 / (STATES - 1)) + np.eye(STATES) * (0.95 - 0.05 / (STATES - 1))
    return np.full(STATES, 1 / STATES), move, emit / emit.sum(0)


def _runs(blobs: list, limit: int = 1 << 19) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    """Groups of class sequences: (classes, starts, sizes, index of the first)."""
    at = 0
    while at < len(blobs):
        end, size = at, 0
        while end < len(blobs) and (end == at or size + len(blobs[end]) // 2 <= limit):
            size += len(blobs[end]) // 2
            end += 1
        parts = [np.frombuffer(b, np.uint16) for b in blobs[at:end]]
        sizes = np.array([len(p) for p in parts])
        yield np.concatenate(parts).astype(np.int64), np.cumsum(sizes) - sizes, sizes, at
        at = end


def _by_length(column: pa.Array) -> tuple[np.ndarray, list]:
    """Sequences longest first, so that those of similar length run together."""
    blobs = [b.as_buffer() for b in column]
    order = np.argsort([-len(b) for b in blobs], kind="stable")
    return order, [blobs[i] for i in order]


def train(sequences: DataFrame, passes: int = 4) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Baum-Welch over all rows of ``sequences`` (a binary column ``classes``)."""
    tables = _first_tables()
    names = [f"s{k}" for k in range(STATES)]
    for _ in range(passes):
        shared = sequences.sparkSession.sparkContext.broadcast(tables)

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            initial, move, emit = shared.value
            sums = np.zeros((CLASSES + STATES + 1, STATES))
            for batch in batches:
                for classes, starts, sizes, _ in _runs(_by_length(batch["classes"])[1]):
                    # Very long texts are trained on as several sequences.
                    cuts = [(s + c, min(LONGEST_RUN, n - c)) for s, n in zip(starts.tolist(), sizes.tolist()) for c in range(0, n, LONGEST_RUN)]
                    run = Batch(classes, *np.array(cuts).T)
                    begin, moves, weight = run.expected(initial, move, emit)
                    for k in range(STATES):
                        sums[:CLASSES, k] += np.bincount(run.classes, weight[:, k], CLASSES)
                    sums[CLASSES:-1] += moves
                    sums[-1] += begin
            used = np.flatnonzero(sums.any(1))
            yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(sums[used, k]) for k in range(STATES))], ["slot", *names])

        rows = sequences.select("classes").mapInArrow(expect, ", ".join(["slot long", *(f"{c} double" for c in names)])) \
            .groupBy("slot").agg(*(F.sum(c).alias(c) for c in names)).toPandas()
        sums = np.zeros((CLASSES + STATES + 1, STATES))
        sums[rows["slot"]] = rows[names]
        emit, move, initial = sums[:CLASSES] + 0.01, sums[CLASSES:-1] + 0.1, sums[-1] + 0.1
        tables = initial / initial.sum(), move / move.sum(1, keepdims=True), emit / emit.sum(0)
    return tables


def log_likelihoods(column: pa.Array, tables: tuple, class_cost: np.ndarray) -> np.ndarray:
    """log10 probability of each class sequence, less ``class_cost`` of each of its classes."""
    initial, move, emit = tables
    order, blobs = _by_length(column)
    scores = np.zeros(len(column))
    for classes, starts, sizes, at in _runs(blobs):
        carried, first = np.tile(initial, (len(sizes), 1)), True
        for cut in range(0, int(sizes.max()), LONGEST_RUN):
            live = np.flatnonzero(sizes > cut)
            run = Batch(classes, starts[live] + cut, np.minimum(sizes[live] - cut, LONGEST_RUN))
            entering = carried[live] if first else carried[live] @ move
            alpha, scale = run.forward(entering[run.order], move, emit)
            value = np.log10(scale) - class_cost[run.classes]
            rank = np.arange(len(value)) - np.repeat(run.first[:-1], run.active)
            scores[order[at + live[run.order]]] += np.bincount(rank, value, len(live))
            last = np.minimum(sizes[live] - cut, LONGEST_RUN)[run.order] - 1
            carried[live[run.order]] = alpha[run.first[last] + np.arange(len(live))]
            first = False
    return scores


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, words in text_chunks(batch["text"], 8 << 20):
            hashes, classes, _ = _tokens(words)
            distinct, first, n = np.unique(hashes, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(classes[first].astype(np.int32)), pa.array(n)], ["word", "class", "n"])


def score_texts(docs: DataFrame, held_out: Column, passes: int = 4) -> DataFrame:
    """Score every document under a model of those for which ``held_out`` is false.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and the end), ``n_known`` (tokens seen
    in training), ``train_tokens``, ``base_score`` (log10 probability under add-one word
    frequencies) and ``score`` (under the hidden Markov model). A null or empty text is its end
    token. Repeated rows are scored alike, and count in training as often as they occur. Words
    are told apart by a 64-bit hash.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "hidden_markov")
    texts = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))

    counts = (texts.filter(~F.col("held_out")).select("text").mapInArrow(_count_words, "word long, class int, n long")
              .groupBy("word", "class").agg(F.sum("n").alias("n")))
    counts.write.parquet(f"{folder}/words")
    counts = spark.read.parquet(f"{folder}/words")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    heavy = counts.filter(F.col("n") * HEAVY >= total).select("word", "n").toPandas().sort_values("word")
    by_class = counts.groupBy("class").agg((F.sum("n") + F.count(F.lit(1))).alias("weight")).toPandas()
    weight = np.zeros(CLASSES)
    weight[by_class["class"]] = by_class["weight"]
    class_cost = np.log10(weight + 1)  # the classes' totals, with one unseen word each
    known = spark.sparkContext.broadcast((heavy["word"].to_numpy(np.int64), heavy["n"].to_numpy(np.int64)))

    def heavy_counts(hashes: np.ndarray) -> np.ndarray:
        words, n = known.value
        if not len(words):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(words, keys := hashes.view(np.int64)), len(words) - 1)
        return np.where(words[at] == keys, n[at], 0)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words in text_chunks(batch["text"]):
                hashes, classes, bounds = _tokens(words)
                distinct, back = np.unique(hashes, return_inverse=True)
                n = heavy_counts(distinct)[back]
                rows, codes = len(bounds) - 1, classes.astype(np.uint16)
                per_text = lambda x: np.add.reduceat(x, bounds[:-1])
                yield pa.RecordBatch.from_arrays(
                    [*(batch[c].slice(first, rows) for c in ("doc_id", "held_out", "text_key")), pa.array(np.diff(bounds)), pa.array(per_text((n > 0).astype(np.int64))),
                     pa.array(per_text(np.log10(n + 1.0))), pa.array([codes[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())],
                    ["doc_id", "held_out", "text_key", "n_tokens", "n_heavy", "heavy_log", "classes"])

    def light_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each document's other words and how often they occur in it."""
        for batch in batches:
            for first, words in text_chunks(batch["text"]):
                hashes, _, bounds = _tokens(words)
                distinct, back = np.unique(hashes, return_inverse=True)
                rest = np.flatnonzero(heavy_counts(distinct)[back] == 0)
                text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[rest]
                pairs, n = np.unique(text * len(distinct) + back[rest], return_counts=True)
                row = pa.array(first + pairs // max(len(distinct), 1))
                yield pa.RecordBatch.from_arrays(
                    [batch["text_key"].take(row), pa.array(distinct[pairs % max(len(distinct), 1)].view(np.int64)), pa.array(n.astype(np.int32))],
                    ["text_key", "word", "times"])

    keyed = texts.withColumn("text_key", F.xxhash64("doc_id", "text"))
    keyed.mapInArrow(encode, "doc_id long, held_out boolean, text_key long, n_tokens long, n_heavy long, heavy_log double, classes binary").write.parquet(f"{folder}/texts")
    sequences = spark.read.parquet(f"{folder}/texts")
    light = (keyed.select("text_key", "text").mapInArrow(light_words, "text_key long, word long, times int")
             .join(counts.filter(F.col("n") * HEAVY < total).select("word", "n"), "word")
             .groupBy("text_key").agg(F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("light_log"), F.sum("times").alias("n_light")))
    # Rows that repeat a document add up above; each gets its share.
    copies = sequences.groupBy("text_key").agg(F.count(F.lit(1)).alias("copies"))
    light = light.join(copies, "text_key").select("text_key", (F.col("light_log") / F.col("copies")).alias("light_log"),
                                                  (F.col("n_light") / F.col("copies")).cast("long").alias("n_light"))

    tables = train(sequences.filter(~F.col("held_out")), passes)
    model = spark.sparkContext.broadcast((tables, class_cost))

    @F.arrow_udf("double")
    def likelihood(classes: pa.Array) -> pa.Array:
        return pa.array(log_likelihoods(classes, *model.value))

    words_log = F.col("heavy_log") + F.coalesce("light_log", F.lit(0.0))
    scored = sequences.withColumn("path", likelihood("classes")).drop("classes").join(light, "text_key", "left")
    return scored.select(
        "doc_id", "held_out", "n_tokens", (F.col("n_heavy") + F.coalesce("n_light", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (words_log - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"), (F.col("path") + words_log).alias("score"))
