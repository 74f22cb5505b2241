"""Quality rules: fixed word-count and repetition rules, then robust multivariate outliers.

Each document is a vector of transformed text statistics. For every language and source the
centre and covariance of the bulk of the documents are estimated by the minimum covariance
determinant: keep the three quarters of documents nearest to the current centre, estimate
again, repeat. Documents far from the bulk by Mahalanobis distance are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiloom.llm.words import HASHED_BYTES, Words, hash_ranges, mix, text_chunks
from kpiloom.session import run_folder, small_batches

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_MARK = np.isin(np.arange(256), list(b"!?\"'()[]{}=_~^@/\\+;:`"))
_CAPITAL = (np.arange(256) >= 65) & (np.arange(256) <= 90)

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_marks",
          "n_capitals", "n_lines")
FEATURES = 5
# Smallest standard deviation of each statistic, so that one that hardly varies within a
# source does not make every small difference an outlier.
LEAST_SPREAD = (0.5, 0.08, 0.25, 0.25, 0.25)
Z_LIMIT = 6.0


def _repeats(group: np.ndarray, key: np.ndarray) -> np.ndarray:
    """For each item, how often its key occurs in its group, and whether it is the first."""
    _, first, back, count = np.unique(mix(key ^ mix(group.astype(np.uint64) + np.uint64(1))),
                                      return_index=True, return_inverse=True, return_counts=True)
    leads = np.zeros(len(key), bool)
    leads[first] = True
    return count[back], leads


def text_statistics(words: Words) -> dict[str, np.ndarray]:
    """Counts of each text of a chunk; ``COUNTS`` names them."""
    data, offsets, n = words.data, words.offsets, len(words.offsets) - 1
    def per_text(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags)])
        return sums[offsets[1:]] - sums[offsets[:-1]]
    out = {"n_words": np.diff(words.bounds),
           "word_chars": per_text(words.inside & ((data & 0xC0) != 0x80)),
           "n_symbols": per_text(_SYMBOL[data]), "n_marks": per_text(_MARK[data]),
           "n_capitals": per_text(_CAPITAL[data] | (np.append(0, data[:-1]) == 0xC3) & (data >= 0x80) & (data <= 0x9E))}

    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([offsets[1:], breaks]))
    filled = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[filled], ends[filled]
    text = np.searchsorted(offsets, starts, "right") - 1
    _, leads = _repeats(text, hash_ranges(data, starts, ends))
    out["n_lines"] = np.bincount(text, minlength=n)
    out["n_dup_lines"] = np.bincount(text[~leads], minlength=n)

    text, h = words.text_of(), words.hashes()
    inner = np.flatnonzero(text[2:] == text[:-2]) if len(h) > 2 else np.empty(0, np.int64)
    triple = mix(mix(h[inner] + np.uint64(3)) * np.uint64(5) + h[inner + 1]) * np.uint64(7) + h[inner + 2]
    count, _ = _repeats(text[inner], triple)
    repeated = np.zeros(len(h), bool)
    for k in range(3):
        repeated[inner[count > 1] + k] = True
    out["n_repeat_words"] = np.bincount(text[repeated], minlength=n)
    return out


def features(c: dict[str, np.ndarray]) -> np.ndarray:
    """The transformed statistic vector of each text: length, word length, and the shares of
    symbols, other marks and capitals, all on a log scale."""
    words = np.maximum(c["n_words"], 1)
    return np.stack([np.log(words), np.log(np.maximum(c["word_chars"], 1) / words),
                     *(np.log(c[k] / words + 0.05) for k in ("n_symbols", "n_marks", "n_capitals"))], 1)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [text_statistics(words) for _, words in text_chunks(batch["text"], HASHED_BYTES)]
        counts = {k: np.concatenate([np.empty(0, np.int64), *(p[k] for p in parts)]) for k in COUNTS}
        x = features(counts)
        yield pa.RecordBatch.from_arrays(
            [*(batch[c] for c in batch.schema.names if c != "text"),
             *(pa.array(counts[k].astype(np.int64)) for k in COUNTS), *(pa.array(x[:, i]) for i in range(FEATURES))],
            [*(c for c in batch.schema.names if c != "text"), *COUNTS, *(f"x{i}" for i in range(FEATURES))])


def measure(docs: DataFrame, *keep: str) -> DataFrame:
    """Text statistics and features of each document, with the columns ``keep``."""
    kept = docs.select(*keep, "text")
    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name != "text"]
    schema = ", ".join([*kinds, *(f"{c} long" for c in COUNTS), *(f"x{i} double" for i in range(FEATURES))])
    return kept.mapInArrow(_measure, schema)


_PAIRS = [(i, j) for i in range(FEATURES) for j in range(i, FEATURES)]
_CENTRE = [f"m{i}" for i in range(FEATURES)]
_INVERSE = [f"p{i}{j}" for i, j in _PAIRS]


def _distance() -> Column:
    """Squared Mahalanobis distance from the joined centre and inverse covariance."""
    off = [F.col(f"x{i}") - F.col(f"m{i}") for i in range(FEATURES)]
    terms = [off[i] * off[j] * F.col(f"p{i}{j}") * (1 if i == j else 2) for i, j in _PAIRS]
    return sum(terms[1:], terms[0])


def _invert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Centre and inverse covariance of each group from its sums of products."""
    for rows in batches:
        mean = rows[[f"s{i}" for i in range(FEATURES)]].to_numpy(float)
        cov = np.zeros((len(rows), FEATURES, FEATURES))
        for i, j in _PAIRS:
            cov[:, i, j] = cov[:, j, i] = rows[f"s{i}{j}"] - mean[:, i] * mean[:, j]
        # The bulk understates the spread of all clean documents; the diagonal gets a floor.
        cov = cov * rows["widen"].to_numpy()[:, None, None] + np.diag(np.square(LEAST_SPREAD))
        inverse = np.linalg.inv(cov)
        out = rows[["lang_group", "source_group"]].copy()
        for i in range(FEATURES):
            out[f"m{i}"] = mean[:, i]
        for i, j in _PAIRS:
            out[f"p{i}{j}"] = inverse[:, i, j]
        yield out


def outlier_distances(measured: DataFrame, steps: int = 3, bulk: float = 0.75,
                      least_group: int = 200) -> DataFrame:
    """Add ``distance``, each document's Mahalanobis distance from the bulk of its language
    and source.

    Sources with fewer than ``least_group`` documents in a language are judged together with
    the other small ones of that language. If these are fewer than a quarter of ``least_group``
    together, the bulk of the whole language is their measure, or that of all documents if the
    language is as small. Only in a table that is smaller still is distance null.
    """
    group = ["lang_group", "source_group"]
    small, least = F.col("n") < least_group, least_group // 4
    sizes = measured.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n"))
    langs = sizes.groupBy(F.col("lang").alias("l")).agg(F.sum("n").alias("in_lang"), F.sum(F.when(small, F.col("n")).otherwise(0)).alias("in_small"))
    named = lambda lang, source: F.struct(lang.alias("lang_group"), source.alias("source_group"))
    lang = F.coalesce("lang", F.lit(""))
    own = named(lang, F.when(small, "").otherwise(F.concat(F.lit("="), F.coalesce("source", F.lit("")))))
    whole, every = named(lang, F.lit("*")), named(F.lit(""), F.lit("**"))
    few, tiny = F.col("in_small").between(1, least - 1), F.col("in_lang") < least
    judged_by = F.when(tiny, every).when(small & few, whole).otherwise(own)
    # A document also informs the wider groups that others are judged by.
    informs = [judged_by, F.when(few & ~tiny, whole)]
    if not langs.filter(tiny).isEmpty():
        informs.append(every)
    sizes = sizes.join(langs, F.col("lang").eqNullSafe(F.col("l"))).select(
        "l", F.col("source").alias("s"), judged_by.alias("judged_by"), F.array_distinct(F.array_compact(F.array(*informs))).alias("informs"))
    placed = measured.join(sizes, F.col("lang").eqNullSafe(F.col("l")) & F.col("source").eqNullSafe(F.col("s"))).drop("l", "s")
    x = placed.select(*(f"x{i}" for i in range(FEATURES)), F.inline("informs"))

    # First centre: medians and quartile ranges, which a quarter of junk does not move.
    quartiles = x.groupBy(*group).agg(F.count(F.lit(1)).alias("n"), *(
        F.percentile_approx(f"x{i}", [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i in range(FEATURES)))
    spread = lambda i: F.pow((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.35, F.lit(2)) + LEAST_SPREAD[i] ** 2
    shape = quartiles.filter(F.col("n") >= least).select(
        *group, *(F.col(f"q{i}")[1].alias(f"m{i}") for i in range(FEATURES)),
        *((1 / spread(i) if i == j else F.lit(0.0)).alias(f"p{i}{j}") for i, j in _PAIRS))
    schema = ", ".join([*(f"{g} string" for g in group), *(f"{c} double" for c in [*_CENTRE, *_INVERSE])])
    folder = run_folder(measured.sparkSession, "quality_shapes")
    for step in range(steps):
        near = x.join(shape, group).withColumn("d", _distance())
        limit = near.groupBy(*group).agg(F.percentile_approx("d", bulk, 1000).alias("limit"))
        bulk_rows = near.join(limit, group).filter(F.col("d") <= F.col("limit"))
        sums = bulk_rows.groupBy(*group).agg(
            *(F.avg(f"x{i}").alias(f"s{i}") for i in range(FEATURES)),
            *(F.avg(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"s{i}{j}") for i, j in _PAIRS), F.lit(1.8).alias("widen"))
        sums.mapInPandas(_invert, schema).write.parquet(f"{folder}/{step}")
        shape = measured.sparkSession.read.parquet(f"{folder}/{step}")
    placed = placed.select(*measured.columns, "judged_by.*")
    return placed.join(shape, group, "left").withColumn("distance", F.sqrt(_distance())).drop(*group, *_CENTRE, *_INVERSE)


def judge(docs: DataFrame, *keep: str, limit: float = Z_LIMIT) -> DataFrame:
    """Statistics and verdict of each document: ``COUNTS``, ``base_failed``, ``distance`` and
    ``kept``, with the columns ``keep`` of the documents.

    ``base_failed`` holds for fewer than 50 words, or where more than half of the words lie in
    repeated runs of three. ``kept`` is false for those and for outliers. A null or empty text
    has no words and fails; null languages and sources form groups of their own; repeated rows
    are judged alike.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "quality_counts")
    with small_batches(spark):
        measure(docs, *dict.fromkeys([*keep, "lang", "source"])).write.parquet(folder)
    measured = spark.read.parquet(folder)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    good = measured.withColumn("base_failed", failed)
    judged = outlier_distances(good)
    return (judged.withColumn("kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= limit))
            .drop(*(f"x{i}" for i in range(FEATURES))))
