"""Language identification by prediction by partial matching.

For each language a tree of byte contexts of up to three bytes holds how often each next byte
followed. A byte's code length comes from the longest context that has seen it; every shorter
step pays the escape probability. The language that codes a text in the fewest bits wins.
The statistics are frozen after training, so each text's code length is exact and independent
of the order in which texts are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiloom.llm.words import text_chunks

# Bytes as context symbols: 0 for all but letters, 1-26 for letters of either case, then the
# bytes of longer characters (continuation bytes, two-byte leads, groups of rarer leads).
_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[65:91] = _SYMBOL[97:123] = np.arange(1, 27)
_SYMBOL[0x80:0xC0] = np.arange(27, 91)
_SYMBOL[0xC2:0xE0] = np.arange(91, 121)
_SYMBOL[0xE0:0xF0] = 121 + np.arange(16) // 4
_SYMBOL[0xF0:] = 125
SIZE = 128
# With very many languages, each one's most frequent contexts, up to this many in all.
MAX_COUNTS = 20_000_000


def context_codes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each byte's symbol with the three before it in its text, as one number."""
    symbol = _SYMBOL[data]
    code = symbol.copy()
    starts = offsets[:-1][np.diff(offsets) > 0]
    place = np.arange(len(data)) - np.repeat(starts, np.diff(offsets)[np.diff(offsets) > 0])
    for back in (1, 2, 3):
        earlier = np.zeros(len(data), np.int64)
        earlier[back:] = symbol[:-back] if len(data) > back else 0
        code += np.where(place >= back, earlier, 0) << (7 * back)
    return code


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lang = batch["lang"].dictionary_encode()
        names, index = lang.dictionary.to_pylist(), lang.indices.to_numpy()
        for first, words in text_chunks(batch["text"], scan=False):
            of = np.repeat(index[first:first + len(words.offsets) - 1], np.diff(words.offsets))
            keys, counts = np.unique((of.astype(np.int64) << 28) + context_codes(words.data, words.offsets), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([names[i] for i in (keys >> 28).tolist()], pa.string()), pa.array(keys & ((1 << 28) - 1)), pa.array(counts)],
                ["lang", "code", "n"])


class ContextTrees:
    """Code lengths of every symbol in every kept context, for each language."""

    def __init__(self, languages: list[str], lang: np.ndarray, code: np.ndarray, n: np.ndarray,
                 max_cells: int = 16_000_000):
        self.languages, langs = languages, len(languages)
        table = np.full((langs, SIZE), 1.0 / SIZE)
        table = self._extend(table[:, None], lang, np.zeros(len(code), np.int64), code % SIZE, n, 1)[:, 0]
        # The most frequent contexts, those of one symbol first, share one table.
        levels, self.node = [table[:, None]], np.zeros(SIZE ** 3, np.int64)
        room = max_cells // (langs * SIZE)
        for length in (1, 2, 3):
            most = min(SIZE, room) if length == 1 else max(0, room - SIZE) // 2
            context = code // SIZE % SIZE ** length
            distinct, back = np.unique(context, return_inverse=True)
            often = np.bincount(back, n)
            kept = np.sort(distinct[np.argsort(-often, kind="stable")[:most]])
            inside = np.isin(context, kept)
            above = np.concatenate(levels, 1)[:, self.node[kept]]
            first = sum(level.shape[1] for level in levels)
            levels.append(self._extend(above, lang[inside], np.searchsorted(kept, context[inside]), code[inside] % SIZE, n[inside], len(kept)))
            self.node.reshape(-1, SIZE ** length)[:, kept] = first + np.arange(len(kept))
        self.bits = -np.log2(np.concatenate(levels, 1)).astype(np.float32).reshape(langs, -1)
        self.node = self.node.astype(np.int32)

    @staticmethod
    def _extend(shorter: np.ndarray, lang: np.ndarray, context: np.ndarray, symbol: np.ndarray, n: np.ndarray, contexts: int) -> np.ndarray:
        """Probabilities one context step longer: a seen symbol by its count, an unseen one by
        the escape (as likely as there are distinct symbols) and the shorter context."""
        seen = np.zeros((len(shorter), contexts, SIZE))
        np.add.at(seen, (lang, context, symbol), n)
        total, distinct = seen.sum(2, keepdims=True), (seen > 0).sum(2, keepdims=True)
        whole = np.maximum(total + distinct, 1)
        return np.where(total == 0, shorter, np.where(seen > 0, seen / whole, distinct / whole * shorter))

    def code_lengths(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bits that each language needs for each text."""
        code = context_codes(data, offsets)
        cell = self.node[code // SIZE].astype(np.int64) * SIZE + code % SIZE
        sums = np.zeros((len(offsets) - 1, len(self.languages)))
        filled = np.diff(offsets) > 0
        for i, bits in enumerate(self.bits):
            if filled.any():
                sums[filled, i] = np.add.reduceat(bits[cell].astype(np.float64), offsets[:-1][filled])
        return sums


def learn(labelled: DataFrame, sample_docs: int = 2000) -> ContextTrees | None:
    """Context trees from documents with ``text`` and ``lang``, for every language: all of its
    distinct texts, or a random ``sample_docs`` of them on average if it has more. None without any.
    """
    rows = labelled.select("text", "lang", F.xxhash64("text").alias("hash")).filter(F.col("lang").isNotNull() & (F.length("text") > 0))
    sizes = rows.select("lang", "hash").distinct().groupBy("lang").agg(F.count(F.lit(1)).alias("n")).toArrow()
    if not len(sizes):
        return None
    chance = F.pmod(F.col("hash"), F.lit(1_000_000)) / 1_000_000
    sample = (rows.join(labelled.sparkSession.createDataFrame(sizes), "lang").filter(chance < sample_docs / F.col("n"))
              .dropDuplicates(["lang", "hash"]).select("text", "lang"))
    counts = sample.mapInArrow(_count, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    if len(sizes) > 200:
        place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "code"))
        counts = counts.withColumn("place", place).filter(F.col("place") <= max(1, MAX_COUNTS // len(sizes))).drop("place")
    counts = counts.toPandas()
    if counts.empty:
        return None
    languages = sorted(set(counts["lang"]))
    lang = np.searchsorted(languages, counts["lang"].to_numpy(str))
    return ContextTrees(languages, lang, counts["code"].to_numpy(), counts["n"].to_numpy())


def predict_language(docs: DataFrame, trees: ContextTrees | None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (its probability among the learned languages) from the
    text alone. A null text, or one without a letter, is ``und`` with score 0, as is every
    text if nothing was learned. Existing columns of those names are replaced."""
    unknown = F.coalesce(~F.col("text").rlike(r"\p{L}"), F.lit(True))
    if trees is None:
        return docs.withColumn("lang_pred", F.lit("und")).withColumn("score", F.lit(0.0))
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    @F.arrow_udf("struct<lang: string, score: double>")
    def classify(texts: pa.Array) -> pa.Array:
        model = shared.value
        bits = np.concatenate([np.zeros((0, len(model.languages))), *(
            model.code_lengths(w.data, w.offsets) for _, w in text_chunks(texts, max(1 << 16, (4 << 20) // len(model.languages)), scan=False))])
        best = bits.argmin(1)
        score = 1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
        return pa.StructArray.from_arrays([pa.array(np.array(model.languages)[best], pa.string()), pa.array(score)], ["lang", "score"])

    return (docs.withColumn("_language", classify("text"))
            .withColumn("lang_pred", F.when(unknown, "und").otherwise(F.col("_language.lang")))
            .withColumn("score", F.when(unknown, 0.0).otherwise(F.col("_language.score"))).drop("_language"))
