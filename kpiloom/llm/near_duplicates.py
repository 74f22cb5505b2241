"""Near-duplicate groups by MinHash with one permutation.

A document is the set of its five-word shingles. One hash of every shingle fills 128 bins with
their smallest values; empty bins copy a bin drawn by a shared random sequence (optimal
densification). Documents that agree on a band of five bins share a bucket. Each bucket first
proposes a star: its centre, the document that shares buckets with most others, with every other
one. Where that leaves several groups, the remaining pairs of a small bucket are all proposed. In
a large one, documents are compared by how they differ from the centre: two that are near each
other but not both near the centre share some of these differences, so a join on the rarest of
them finds every such pair. Every candidate is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiloom.llm.columns import split_by_keys
from kpiloom.llm.words import HASHED_BYTES, Words, mix, text_chunks
from kpiloom.session import run_folder, small_batches

SHINGLE, BINS, ROWS = 5, 128, 5
BANDS = BINS // ROWS
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
# Shingles are counted by their leading bits; the counts only order the differences.
COUNTED_BITS = 20
_REST = np.uint64(64 - COUNTED_BITS)


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text of a chunk, lower-cased: (text, 64-bit hash), by text."""
    words.lower()
    h, first, last = words.hashes(), words.bounds[:-1], words.bounds[1:]
    starts = np.flatnonzero(words.text_of()[SHINGLE - 1:] == words.text_of()[:max(len(h) - SHINGLE + 1, 0)]) if len(h) >= SHINGLE else np.empty(0, np.int64)
    code = np.full(len(starts), 1, np.uint64)
    for k in range(SHINGLE):
        code = mix(code * np.uint64(31) + h[starts + k])
    text = words.text_of()[starts]
    # A text with fewer words is one shingle of all of them.
    few = np.flatnonzero((last > first) & (last - first < SHINGLE))
    whole = np.ones(len(few), np.uint64)
    for k in range(SHINGLE - 1):
        has = first[few] + k < last[few]
        whole[has] = mix(whole[has] * np.uint64(31) + h[first[few][has] + k])
    text, code = np.concatenate([text, few]), np.concatenate([code, whole])
    _, kept = np.unique(mix(code ^ mix(text.astype(np.uint64) + np.uint64(1))), return_index=True)
    kept = kept[np.argsort(text[kept], kind="stable")]
    return text[kept], code[kept]


def signatures(text: np.ndarray, code: np.ndarray, n: int) -> np.ndarray:
    """The densified bins of each text; all empty for a text without words."""
    bins = np.full(n * BINS, _EMPTY)
    np.minimum.at(bins, text * BINS + (code >> np.uint64(57)).astype(np.int64), code << np.uint64(7))
    filled = (bins != _EMPTY).reshape(n, BINS)
    row, column = np.nonzero(~filled & filled.any(1)[:, None])
    bins, dense, turn = bins.reshape(n, BINS), bins.reshape(n, BINS).copy(), 0
    while len(row):
        turn += 1
        source = (mix(column.astype(np.uint64) + np.uint64(turn * 1009)) % np.uint64(BINS)).astype(np.int64)
        hit = filled[row, source]
        dense[row[hit], column[hit]] = bins[row[hit], source[hit]]
        row, column = row[~hit], column[~hit]
    return dense


def band_keys(dense: np.ndarray) -> np.ndarray:
    """One 64-bit bucket key per band."""
    keys = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(dense), 1))
    for k in range(ROWS):
        keys = mix(keys * np.uint64(31) + dense[:, k:BANDS * ROWS:ROWS])
    return keys.view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, words in text_chunks(batch["text"], HASHED_BYTES):
            n = len(words.offsets) - 1
            text, code = shingles(words)
            size = np.bincount(text, minlength=n)
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(code + np.uint64(11)))])
            ends = np.concatenate([[0], np.cumsum(size)])
            keys = band_keys(signatures(text, code, n))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(first, n), pa.array(size.astype(np.int64)), pa.array((sums[ends[1:]] - sums[ends[:-1]]).view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * BANDS), pa.array(keys.ravel()))],
                ["doc_id", "n_shingles", "set_id", "buckets"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, words in text_chunks(batch["text"], HASHED_BYTES):
            n = len(words.offsets) - 1
            text, code = shingles(words)
            ends = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=n))])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(first, n), pa.array([np.sort(code[a:b]).tobytes() for a, b in zip(ends, ends[1:])], pa.binary())],
                ["doc_id", "codes"])


def _confirm(percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = np.zeros(len(batch), bool)
            for i, (x, y) in enumerate(zip(batch["codes_a"], batch["codes_b"])):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                if 100 * min(len(x), len(y)) >= percent * max(len(x), len(y)):
                    both = np.sort(np.concatenate([x, y]), kind="stable")
                    shared = np.count_nonzero(both[1:] == both[:-1])
                    linked[i] = 100 * shared >= percent * (len(x) + len(y) - shared)
            yield batch.select(["a", "b"]).filter(pa.array(linked))
    return confirm


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of this task have shingles with the same leading bits."""
    counts = np.zeros(1 << COUNTED_BITS, np.int64)
    for batch in batches:
        for codes in batch["codes"]:
            np.add.at(counts, np.frombuffer(codes.as_buffer(), np.uint64) >> _REST, 1)
    slots = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(counts[slots])], ["slot", "n"])


def rare_differences(x: np.ndarray, centre: np.ndarray, counts: np.ndarray, percent: int) -> tuple[np.ndarray, bool, int]:
    """The rarest shingles that only one of a set and its centre has, whether the set is far from
    the centre (no link), and how many of the shingles a far partner needs.

    Linked sets x and y differ in at most c (|x| + |y|) shingles, c = (100 - percent) / (100 +
    percent). So their differences from the centre share at least half of what these have
    together beyond that. Among the rarest n - k + 1 of n differences is one that is shared with
    every set that shares k of them.
    """
    differ = np.setxor1d(x, centre, assume_unique=True)
    n, c = len(differ), (100 - percent) / (100 + percent)
    lacking = centre[np.minimum(np.searchsorted(centre, differ), len(centre) - 1)] == differ
    often = counts[differ >> _REST]
    # All documents of a centre share some shingle with it; those without one are the rest.
    often = np.where(lacking, counts[centre >> _REST].max() - often, often)
    far = n * (100 + percent) > (100 - percent) * (len(x) + len(centre))
    beyond = n - c * len(x)
    # A linked set has at most 100 / percent times the shingles. The small term is for rounding.
    least = max(n - len(x) * (100 - percent) / percent, (beyond - c * len(centre)) / (1 + c)) - 1e-6
    least = max(1, int(np.ceil(least)))
    least_far = max(least, int(np.floor((beyond + c * len(centre)) / 2 - 1e-6)) + 1)
    differ = differ[np.lexsort((differ, often))]
    few = max(0, n - least_far + 1)
    return differ[:max(0, n - least + 1) if far else few], far, few


def _differ(percent: int, shared_counts):
    def differ(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = shared_counts.value
        for whole in batches:
            for first in range(0, len(whole), 1000):
                batch = whole.slice(first, 1000)
                codes, names, far, few, held, differs = [np.empty(0, np.uint64)], [], [], [], [], []
                for x, centre in zip(batch["codes"], batch["codes_centre"]):
                    x, centre = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(centre.as_buffer(), np.uint64)
                    rare, is_far, n = rare_differences(x, centre, counts, percent)
                    codes.append(rare)
                    names.append(np.bitwise_xor.reduce(centre))
                    far.append(is_far)
                    few.append(n)
                    held.append(len(x))
                    differs.append(len(np.setxor1d(x, centre, assume_unique=True)))
                sizes = np.array([len(c) for c in codes[1:]], np.int64)
                row = np.repeat(np.arange(len(sizes)), sizes)
                place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                every = np.array(differs, np.int64)[row]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.array(names, np.uint64)[row].view(np.int64)), pa.array(np.concatenate(codes).view(np.int64)), batch["doc_id"].take(pa.array(row)),
                     batch["group"].take(pa.array(row)), pa.array(np.array(far, bool)[row]), pa.array(place < np.array(few, np.int64)[row]), pa.array(np.array(held, np.int64)[row]),
                     pa.array(every), pa.array(every - place)],
                    ["centre", "code", "doc_id", "group", "far", "early", "n", "differs", "rest"])
    return differ


def enough_left(percent: int) -> Column:
    """Whether two sets of ``n`` and ``m`` shingles can be linked if this is the first difference from
    the centre that they share. They differ from it in ``differs_a`` and ``differs`` shingles, of which
    ``rest_a`` and ``rest`` are left, this one included. Every linked pair passes at its first one."""
    apart = F.col("differs_a") + F.col("differs") - 2 * F.least("rest_a", "rest")
    return (100 + percent) * apart <= (100 - percent) * (F.col("n") + F.col("m"))


def components(links: DataFrame, folder: str) -> DataFrame:
    """Connected components of links (a, b): (node, component), named by the smallest node.

    Alternates two steps until nothing changes: every node hands its larger neighbours, then
    its smaller ones, to the smallest node it knows. Each state is a table in ``folder``.
    """
    spark, state, before = links.sparkSession, links.select("a", "b"), None
    for step in range(1000):
        both = state.unionByName(state.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("m").alias("a"), "b").distinct()
        # Now a < b in every row; b's smaller neighbours meet at the smallest of them.
        least = large.groupBy("b").agg(F.min("a").alias("m"))
        small = large.join(least, "b")
        state = (small.select(F.col("m").alias("a"), "b")
                 .unionByName(small.filter("a > m").select(F.col("m").alias("a"), F.col("a").alias("b"))).distinct())
        state.write.parquet(f"{folder}/{step}")
        state = spark.read.parquet(f"{folder}/{step}")
        now = state.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return state.select(F.col("b").alias("node"), F.col("a").alias("component"))
        before = now
    raise RuntimeError("the groups of links did not settle")


def near_duplicates(docs: DataFrame, percent: int = 80, small_bucket: int = 12) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` of their union or more.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest document reachable over
    links) and ``kept`` (true for that document). Documents with equal sets form one group
    before any pair is looked at. After the first stars, buckets that still hold several groups
    are searched for every link between those groups: all pairs in buckets of up to
    ``small_bucket`` documents, and pairs with a rare common difference from the centre in larger
    ones.

    A document without words has no shingles and stands alone. ``doc_id`` names a document:
    rows that repeat an id share its group. Rows without an id stand alone and are kept.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "near_duplicates")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        with small_batches(spark):
            frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    signed = stored(texts.mapInArrow(_sign, "doc_id long, n_shingles long, set_id long, buckets array<long>"), "signed")
    usable = signed.filter("n_shingles > 0 and doc_id is not null")
    same = usable.groupBy("set_id", "n_shingles").agg(F.min("doc_id").alias("leader"))
    leaders = same.select(F.col("leader").alias("doc_id")).distinct()
    entries = usable.join(leaders, "doc_id", "left_semi").select("doc_id", "n_shingles", F.explode("buckets").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    entries = stored(entries.join(shared, "bucket"), "entries")
    # An original shares more buckets with its edited copies than they do with each other.
    reach = entries.groupBy("doc_id").agg(F.sum("size").alias("reach"))
    centres = entries.join(reach, "doc_id").groupBy("bucket").agg(F.max(F.struct("reach", -F.col("doc_id"), "doc_id", "n_shingles")).alias("c")).select("bucket", F.col("c.doc_id").alias("centre"), F.col("c.n_shingles").alias("n_centre"))
    members = stored(entries.join(centres, "bucket"), "members")
    sets = stored(split_by_keys(texts, "doc_id", members)[0].mapInArrow(_sets, "doc_id long, codes binary"), "sets")

    def alike(n: str, m: str) -> Column:
        """Whether sets of these sizes can overlap enough."""
        return 100 * F.least(n, m) >= percent * F.greatest(n, m)

    def confirmed(pairs: DataFrame, name: str) -> DataFrame:
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).filter("a < b").distinct()
        full = (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("codes").alias("codes_a")), "a")
                .join(sets.select(F.col("doc_id").alias("b"), F.col("codes").alias("codes_b")), "b"))
        return stored(full.select("a", "b", "codes_a", "codes_b").mapInArrow(_confirm(percent), "a long, b long"), name)

    links = confirmed(members.filter(alike("n_shingles", "n_centre")).select(F.col("centre").alias("a"), F.col("doc_id").alias("b")), "stars")
    groups = components(links, f"{folder}/star_groups")
    # A bucket is settled once all its members are in one group.
    named = members.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("group", F.coalesce("component", "doc_id"))
    open_buckets = named.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low < high")
    named = stored(named.join(open_buckets.select("bucket"), "bucket").select("bucket", "doc_id", "n_shingles", "size", "centre", "group"), "open")
    few = named.filter(F.col("size") <= small_bucket)
    across = (few.select("bucket", F.col("doc_id").alias("a"), F.col("group").alias("g"), F.col("n_shingles").alias("n"))
              .join(few.select("bucket", F.col("doc_id").alias("b"), F.col("group").alias("h"), F.col("n_shingles").alias("m")), "bucket")
              .filter("a < b and g <> h").filter(alike("n", "m")).select("a", "b"))

    large = stored(named.filter(F.col("size") > small_bucket).select("centre", "doc_id", "group").distinct(), "large")
    counts = np.zeros(1 << COUNTED_BITS, np.int64)
    often = (sets.join(large.select("doc_id").distinct(), "doc_id", "left_semi").select("codes")
             .mapInArrow(_count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).filter("n > 1").toPandas())
    counts[often["slot"].to_numpy(np.int64)] = often["n"].to_numpy(np.int64)
    placed = (large.join(sets, "doc_id").join(sets.select(F.col("doc_id").alias("centre"), F.col("codes").alias("codes_centre")), "centre")
              .select("doc_id", "group", "codes", "codes_centre"))
    placed = stored(placed.mapInArrow(_differ(percent, spark.sparkContext.broadcast(counts)),
                                      "centre long, code long, doc_id long, group long, far boolean, early boolean, n long, differs long, rest long"), "differences")
    # Two documents near the centre are in one group already, so one of each pair is far from it.
    useful = (placed.groupBy("centre", "code").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.max("far").alias("any_far"))
              .filter("low < high and any_far").select("centre", "code"))
    placed = stored(placed.join(useful, ["centre", "code"]), "common")
    apart = (placed.filter("early").select("centre", "code", F.col("doc_id").alias("a"), F.col("group").alias("g"), F.col("far").alias("far_a"), "n", F.col("differs").alias("differs_a"), F.col("rest").alias("rest_a"))
             .join(placed.filter("far").select("centre", "code", F.col("doc_id").alias("b"), F.col("group").alias("h"), "early", F.col("n").alias("m"), "differs", "rest"), ["centre", "code"])
             .filter("g <> h and (not far_a or (early and a < b))").filter(alike("n", "m")).filter(enough_left(percent)).select("a", "b"))
    tried = members.select(F.least("centre", "doc_id").alias("a"), F.greatest("centre", "doc_id").alias("b"))
    fresh = across.unionByName(apart).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    found = confirmed(fresh.join(tried, ["a", "b"], "left_anti"), "others")
    if not found.isEmpty():
        groups = components(links.unionByName(found), f"{folder}/groups")

    named = usable.select("doc_id", "n_shingles", "set_id").join(same, ["set_id", "n_shingles"])
    named = (named.join(groups.withColumnRenamed("node", "leader"), "leader", "left")
             .groupBy("doc_id").agg(F.min(F.coalesce("component", "leader")).alias("component_id")))
    return (signed.select("doc_id", "n_shingles").join(named, "doc_id", "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
