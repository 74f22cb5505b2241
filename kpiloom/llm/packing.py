"""Packing documents into fixed-length training sequences: shortest pack first over the length
histogram.

A document's tokens are cut into full sequences and one remainder. Only the number of
remainders per length (at most one entry per possible length) reaches the driver, where lengths
are placed longest first, each into the emptiest pack pattern that has room. Patterns carry
counts, so the work there does not grow with the data. Remainders then find their place by
their rank among the remainders of their length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiloom.llm.bpe import _shared, read_vocabulary
from kpiloom.session import run_folder, small_batches

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def cut_documents(docs: DataFrame, vocabulary_path: str, size: int, end_id: int) -> DataFrame:
    """Encode each document, add the end token, and cut it into pieces of ``size`` tokens; the
    last piece is what remains."""
    vocabulary = read_vocabulary(docs.sparkSession, vocabulary_path)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _shared(vocabulary)
        for batch in batches:
            texts = bpe.encode_texts(batch["text"])
            offsets, ids = texts.offsets.to_numpy(), texts.values.to_numpy()
            rows = []
            for i, doc_id in enumerate(batch["doc_id"].to_pylist()):
                tokens = np.append(ids[offsets[i]:offsets[i + 1]], end_id).astype("<u4")
                rows += [(doc_id, at, len(part := tokens[at:at + size]), zlib.crc32(part.tobytes()), len(tokens))
                         for at in range(0, len(tokens), size)]
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             [c.split()[0] for c in PIECES.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def pack_histogram(counts: dict[int, int], size: int) -> list[tuple[int, tuple[int, ...]]]:
    """Shortest-pack-first packing of a length histogram: (count, lengths in a pack).

    Lengths go longest first. Each goes to the patterns with the lowest total so far, if they
    have room, and else opens new packs.
    """
    open_packs: dict[int, list[tuple[int, tuple[int, ...]]]] = {}
    for length in sorted((n for n in counts if counts[n]), reverse=True):
        left, changed = counts[length], []
        for total in sorted(open_packs):
            if total + length > size or not left:
                break
            patterns = open_packs[total]
            while patterns and left:
                count, lengths = patterns.pop()
                used = min(count, left)
                left -= used
                changed.append((total + length, used, (*lengths, length)))
                if count > used:
                    patterns.append((count - used, lengths))
            if not patterns:
                del open_packs[total]
        # A length that is still left fits into packs it has just joined, or needs new ones.
        fits = size // length
        if left >= fits:
            changed.append((fits * length, left // fits, (length,) * fits))
        if left % fits:
            changed.append((left % fits * length, 1, (length,) * (left % fits)))
        for total, count, lengths in changed:
            open_packs.setdefault(total, []).append((count, lengths))
    return [pack for total in sorted(open_packs, reverse=True) for pack in open_packs[total]]


def _slots(packs: list[tuple[int, tuple[int, ...]]], size: int, first: int) -> list[np.ndarray]:
    """Where pieces go: ranks from ``key`` on (length and first rank in one number) belong to
    the sequences from ``sequence`` on, at ``offset``."""
    taken, keys, sequences, offsets = {}, [], [], []
    for count, lengths in packs:
        at = 0
        for length in lengths:
            keys.append((length << 44) + taken.get(length, 0))
            sequences.append(first)
            offsets.append(at)
            taken[length] = taken.get(length, 0) + count
            at += length
        first += count
    order = np.argsort(keys)
    return [np.array(x, np.int64)[order] for x in (keys, sequences, offsets)]


def pack_documents(docs: DataFrame, vocabulary_path: str, size: int = 2048, end_id: int = 1,
                   ranked_rows: int = 100_000) -> DataFrame:
    """Pack all documents into sequences of at most ``size`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (tokens of the document before it),
    ``length``, ``ids_crc32`` (of its ids as little-endian unsigned 32-bit numbers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence. Repeated rows are packed as
    often as they occur; a null or empty text is one piece with the end token alone; an empty
    table gives no pieces. ``ranked_rows`` is about the number of rows that are ranked together.
    """
    spark = docs.sparkSession
    path = run_folder(spark, "packing")
    with small_batches(spark):
        cut_documents(docs, vocabulary_path, size, end_id).write.parquet(path)
    pieces = spark.read.parquet(path)

    total = pieces.count()
    parts = total // ranked_rows + 1
    group = F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(parts))
    pieces = pieces.withColumn("part", group)
    # Ranks run on from part to part, so no task ranks all pieces of a common length.
    sizes = pieces.groupBy("length", "part").count()
    before = sizes.withColumn("before", F.sum("count").over(
        Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    full = counts.pop(size, 0)
    packs = [(full, (size,))] * bool(full) + pack_histogram(counts, size)
    slots = spark.sparkContext.broadcast(_slots(packs, size, 0))

    rank = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "start", "ids_crc32"))
    ranked = (pieces.withColumn("rank", rank - 1)
              .join(before.select("length", "part", "before"), ["length", "part"])
              .withColumn("rank", F.col("rank") + F.coalesce("before", F.lit(0))))
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, sequences, offsets = slots.value
        for batch in batches:
            key = (batch["length"].to_numpy() << 44) + batch["rank"].to_numpy()
            at = np.searchsorted(keys, key, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in columns), pa.array(sequences[at] + key - keys[at]), pa.array(offsets[at])],
                [*columns, "sequence_id", "offset"])

    return ranked.select(*columns, "rank").mapInArrow(
        place, ", ".join(f"{c} long" for c in [*columns, "sequence_id", "offset"]))
