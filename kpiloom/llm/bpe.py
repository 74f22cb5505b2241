"""Byte-level BPE encoding and decoding: speculate, verify, repair.

Every distinct word is first cut greedily into its longest vocabulary entries. A sequence of
tokens is what merging yields exactly when each adjacent pair is compatible, that is, when
merging the two tokens' bytes on their own leaves the border between them standing. All pairs
of all words are tested together with array operations; only words with an incompatible pair
are merged step by step.
"""

from __future__ import annotations

import heapq
import json
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.llm.pieces import character_classes, split_pieces
from kpiloom.llm.words import HASHED_BYTES, gather, hash_ranges, text_chunks

NEVER = np.iinfo(np.int64).max
CACHED_WORDS = 1_000_000
SHORT = 64  # bytes of a word that is handled in one array with others
DECODED_IDS = 500_000


def tokenizer_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class IntMap:
    """A fixed map from non-negative integers to integers with array lookups (-1: absent)."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        bits = max(4, int(len(keys) * 4).bit_length())
        self.mask, self.shift = (1 << bits) - 1, np.uint64(64 - bits)
        self.keys, self.values = np.full(1 << bits, -1, np.int64), np.full(1 << bits, -1, np.int64)
        at = self._slot(keys)
        while len(keys):
            free = np.flatnonzero(self.keys[at] < 0)
            _, chosen = np.unique(at[free], return_index=True)
            placed = free[chosen]
            self.keys[at[placed]], self.values[at[placed]] = keys[placed], values[placed]
            rest = np.ones(len(keys), bool)
            rest[placed] = False
            keys, values, at = keys[rest], values[rest], (at[rest] + 1) & self.mask

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        at = self._slot(keys)
        there = self.keys[at]
        found = np.where(there == keys, self.values[at], -1)
        missed = np.flatnonzero((there != keys) & (there >= 0))
        at, keys = at[missed], keys[missed]
        while len(missed):
            at = (at + 1) & self.mask
            there = self.keys[at]
            hit = there == keys
            found[missed[hit]] = self.values[at[hit]]
            more = np.flatnonzero(~hit & (there >= 0))
            missed, at, keys = missed[more], at[more], keys[more]
        return found


class ByteBpe:
    """One vocabulary with its merges; works on whole string and id columns."""

    def __init__(self, spec: str):
        spec = json.loads(spec)
        letters = _byte_letters()
        to_bytes = lambda token: bytes(letters[c] for c in token)
        vocab = {to_bytes(t): i for t, i in spec["model"]["vocab"].items()}
        self.added = {t["content"].encode(): t["id"] for t in spec.get("added_tokens", [])}
        self.size = max([*vocab.values(), *self.added.values()]) + 1
        texts = [b""] * self.size
        for token, i in [*vocab.items(), *self.added.items()]:
            texts[i] = token
        self.text_ends = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        self.text_bytes = np.frombuffer(b"".join(texts), np.uint8)
        self.byte_ids = np.array([vocab[bytes([b])] for b in range(256)])
        self.classes = character_classes()

        # For each token: the two halves it was merged from and the rank of that merge.
        self.left, self.right = np.arange(self.size), np.arange(self.size)
        self.made = np.full(self.size, -1, np.int64)
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            a, b = map(to_bytes, pair if isinstance(pair, list) else pair.split(" "))
            x, y, whole = vocab[a], vocab[b], vocab[a + b]
            self.merges[x, y] = (rank, whole)
            if self.made[whole] < 0:
                self.left[whole], self.right[whole], self.made[whole] = x, y, rank
        keys = np.array([x * self.size + y for x, y in self.merges], np.int64)
        self.ranks = IntMap(keys, np.array([r for r, _ in self.merges.values()], np.int64))
        self.whole_of = np.zeros(len(spec["model"]["merges"]), np.int64)
        for rank, whole in self.merges.values():
            self.whole_of[rank] = whole

        # Only tokens that merging can produce are proposed: all single bytes, and those
        # whose halves stay apart until their own merge. They are kept as a prefix tree.
        ids = np.fromiter(vocab.values(), np.int64)
        merged = ids[self.made[ids] >= 0]
        good = np.zeros(self.size, bool)
        good[self.byte_ids] = True
        good[merged] = self.compatible(self.left[merged], self.right[merged], self.made[merged])
        nodes, token_at = {}, [-1]
        for token, i in vocab.items():
            if good[i]:
                node = 0
                for byte in token:
                    if (child := nodes.get(key := node * 256 + byte)) is None:
                        child = nodes[key] = len(token_at)
                        token_at.append(-1)
                    node = child
                token_at[node] = i
        self.tree = IntMap(np.fromiter(nodes, np.int64), np.fromiter(nodes.values(), np.int64))
        self.token_at = np.array(token_at)
        self._reset()

    def _reset(self) -> None:
        """Forget all encoded words but the special tokens."""
        self.flat = np.fromiter(self.added.values(), np.int32, len(self.added))
        self.ends = np.arange(len(self.added) + 1)
        # Hashes of the encoded words in ascending order, and each word's place in ``ends``.
        hashes = [hash_ranges(np.frombuffer(token, np.uint8), np.array([0]), np.array([len(token)]))[0] for token in self.added]
        self.places = np.argsort(np.array(hashes, np.uint64))
        self.known = np.array(hashes, np.uint64)[self.places]

    def compatible(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | None = None) -> np.ndarray:
        """Whether the border between tokens a[i] and b[i] outlasts all merges (before rank
        ``until``). Undoes the later of the two bordering merges again and again: the pair then
        at the border existed until that merge, so it must not have merged earlier."""
        limit = np.full(len(a), NEVER) if until is None else until
        result, live = np.ones(len(a), bool), np.arange(len(a))
        while len(live):
            rank = self.ranks[a * self.size + b]
            merges = (rank >= 0) & (rank < limit)
            result[live[merges]] = False
            of_a, of_b = self.made[a], self.made[b]
            undo_left, later = of_a > of_b, np.maximum(of_a, of_b)
            go = np.flatnonzero(~merges & (later >= 0))
            undo_left, a, b, live = undo_left[go], a[go], b[go], live[go]
            # Equal merges run from left to right: the border pair comes before a merge to its
            # right and after one to its left.
            limit = later[go] + ~undo_left
            a, b = np.where(undo_left, self.right[a], a), np.where(undo_left, b, self.left[b])
        return result

    def longest(self, data: np.ndarray, at: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The longest entry that begins at each place, and where it ends."""
        best, after = np.full(len(at), -1), at.copy()
        walking, node, here = np.arange(len(at)), np.zeros(len(at), np.int64), at
        while len(walking):
            node = self.tree[node * 256 + data[here]]
            on = np.flatnonzero(node >= 0)
            walking, node, here = walking[on], node[on], here[on] + 1
            token = self.token_at[node]
            full = token >= 0
            best[walking[full]], after[walking[full]] = token[full], here[full]
            more = np.flatnonzero(here < ends[walking])
            walking, node, here = walking[more], node[more], here[more]
        return best, after

    def propose(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The greedy cut of words into their longest entries: (word of each token, tokens)."""
        words, tokens = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        short = ends - starts <= SHORT
        live = np.flatnonzero(short)
        at = starts[live]
        while len(live):
            best, after = self.longest(data, at, ends[live])
            words.append(live)
            tokens.append(best)
            more = np.flatnonzero(after < ends[live])
            live, at = live[more], after[more]
        # A long word's entries are looked up at all its places at once, then followed.
        for i in np.flatnonzero(~short).tolist():
            places = np.arange(starts[i], ends[i])
            best, after = self.longest(data, places, np.full(len(places), ends[i]))
            steps, at, taken = (after - starts[i]).tolist(), 0, []
            while at < len(steps):
                taken.append(at)
                at = steps[at]
            words.append(np.full(len(taken), i))
            tokens.append(best[taken])
        words, tokens = np.concatenate(words), np.concatenate(tokens)
        order = np.argsort(words, kind="stable")
        return words[order], tokens[order]

    def merge_rows(self, ids: np.ndarray) -> np.ndarray:
        """Exact merging of many words at once, one per row, padded with -1: in every step each
        word merges its pair of lowest rank, the leftmost among equals."""
        ids = np.pad(ids, ((0, 0), (0, 2)), constant_values=-1)

        def rank_of(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            rank = self.ranks[np.where((a >= 0) & (b >= 0), a * self.size + b, self.size * self.size)]
            return np.where(rank >= 0, rank, NEVER)

        ranks = rank_of(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(ids), ids.shape[1] - 1)
        live, done = np.arange(len(ids)), ids.copy()
        columns = np.arange(ids.shape[1])
        while len(live):
            at = ranks.argmin(axis=1)
            row = np.arange(len(live))
            lowest = ranks[row, at]
            ended = lowest == NEVER
            done[live[ended]] = ids[ended]
            go = np.flatnonzero(~ended)
            live, at, lowest = live[go], at[go], lowest[go]
            row = np.arange(len(go))
            # Drop the right half of each merged pair by moving what follows one place left.
            take = np.minimum(columns + (columns > at[:, None]), len(columns) - 1)
            ids = np.take_along_axis(ids[go], take, 1)
            ranks = np.take_along_axis(ranks[go], take[:, :-1].clip(max=len(columns) - 2), 1)
            ids[row, at] = self.whole_of[lowest]
            ranks[row, at] = rank_of(ids[row, at], ids[row, at + 1])
            before = np.maximum(at - 1, 0)
            ranks[row, before] = np.where(at > 0, rank_of(ids[row, before], ids[row, at]), ranks[row, before])
        return done

    def merge_long(self, word: bytes) -> list[int]:
        """Exact merging of one long word with a queue of its pairs."""
        ids = self.byte_ids[np.frombuffer(word, np.uint8)].tolist()
        n, merges = len(ids), self.merges
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(m[0], i, ids[i], ids[i + 1], m[1]) for i in range(n - 1)
                if (m := merges.get((ids[i], ids[i + 1])))]
        heapq.heapify(heap)
        while heap:
            _, i, x, y, whole = heapq.heappop(heap)
            j = after[i]
            if ids[i] != x or j >= n or ids[j] != y:
                continue
            ids[i], ids[j] = whole, -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if m := merges.get((whole, ids[k])):
                    heapq.heappush(heap, (m[0], i, whole, ids[k], m[1]))
            if (h := before[i]) >= 0 and (m := merges.get((ids[h], whole))):
                heapq.heappush(heap, (m[0], h, ids[h], whole, m[1]))
        return [x for x in ids if x >= 0]

    def encode_words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Speculate on every word, verify all pairs at once, merge only what fails. Returns
        all tokens and the number of tokens of each word."""
        sizes = ends - starts
        word, token = self.propose(data, starts, ends)
        inner = np.flatnonzero(word[1:] == word[:-1])
        pairs, back = np.unique(token[inner] * self.size + token[inner + 1], return_inverse=True)
        failed = np.zeros(len(starts), bool)
        failed[word[inner[~self.compatible(pairs // self.size, pairs % self.size)[back]]]] = True
        kept = ~failed[word]
        words, tokens = [word[kept]], [token[kept]]
        for low, high in ((0, 8), (8, 12), (12, 16), (16, 24), (24, SHORT)):
            these = np.flatnonzero(failed & (sizes > low) & (sizes <= high))
            at = np.minimum(starts[these, None] + np.arange(high), len(data) - 1)
            ids = np.where(np.arange(high) < sizes[these, None], self.byte_ids[data[at]], -1)
            merged = self.merge_rows(ids)
            row, column = np.nonzero(merged >= 0)
            words.append(these[row])
            tokens.append(merged[row, column])
        for i in np.flatnonzero(failed & (sizes > SHORT)).tolist():
            ids = self.merge_long(data[starts[i]:ends[i]].tobytes())
            words.append(np.full(len(ids), i))
            tokens.append(np.array(ids))
        words, tokens = np.concatenate(words), np.concatenate(tokens)
        return tokens[np.argsort(words, kind="stable")], np.bincount(words, minlength=len(starts))

    def encode_chunk(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a chunk in one array, and each text's number of ids."""
        if not len(data):
            return np.empty(0, np.int32), np.zeros(len(offsets) - 1, np.int64)
        if len(self.known) > CACHED_WORDS:
            self._reset()
        starts, ends = split_pieces(data, offsets, self.classes, self.added)
        distinct, first, back = np.unique(hash_ranges(data, starts, ends), return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, distinct)
        seen = np.searchsorted(self.known, distinct, "right") > at
        index = np.full(len(distinct), -1)
        index[seen] = self.places[at[seen]]
        new = np.flatnonzero(~seen)
        if len(new):
            tokens, sizes = self.encode_words(data, starts[first[new]], ends[first[new]])
            index[new] = np.arange(len(new)) + len(self.ends) - 1
            self.known = np.insert(self.known, at[new], distinct[new])
            self.places = np.insert(self.places, at[new], index[new])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
            self.flat = np.concatenate([self.flat, tokens.astype(np.int32)])
        word = index[back]
        sizes = (self.ends[1:] - self.ends[:-1])[word]
        ids = gather(self.flat, self.ends[word], sizes)
        total = np.concatenate([[0], np.cumsum(sizes)])
        return ids, np.diff(total[np.searchsorted(starts, offsets)])

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        """Token ids of each text as a list column; a null text has none."""
        parts = [self.encode_chunk(words.data, words.offsets) for _, words in text_chunks(texts, HASHED_BYTES, scan=False)]
        counts = np.concatenate([np.zeros(1, np.int64), *(n for _, n in parts)])
        ids = np.concatenate([np.empty(0, np.int32), *(i for i, _ in parts)])
        return pa.ListArray.from_arrays(pa.array(np.cumsum(counts).astype(np.int32)), pa.array(ids))

    def decode_ids(self, ids: pa.Array) -> pa.Array:
        """The text of each id list, special tokens included; broken UTF-8 is replaced. Lists are
        decoded a few at a time, since the places of their bytes take much more memory than they do."""
        flat = ids.flatten().to_numpy(zero_copy_only=False)
        ends = np.concatenate([[0], np.cumsum(np.array(ids.value_lengths().fill_null(0)))])
        parts, first = [], 0
        while first < len(ids):
            last = min(max(int(np.searchsorted(ends, ends[first] + DECODED_IDS, "right")) - 1, first + 1), len(ids))
            parts.append(self._decode(flat[ends[first]:ends[last]], ends[first:last + 1] - ends[first]))
            first = last
        return pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    def _decode(self, ids: np.ndarray, ends: np.ndarray) -> pa.Array:
        sizes = (self.text_ends[1:] - self.text_ends[:-1])[ids]
        data = gather(self.text_bytes, self.text_ends[ids], sizes)
        offsets = np.concatenate([[0], np.cumsum(sizes)])[ends]
        texts = pa.LargeStringArray.from_buffers(len(ends) - 1, pa.py_buffer(offsets), pa.py_buffer(data))
        try:
            texts.validate(full=True)
        except pa.ArrowInvalid:
            raw = data.tobytes()
            texts = pa.array([raw[a:b].decode("utf-8", "replace") for a, b in zip(offsets, offsets[1:])], pa.large_string())
        return texts.cast(pa.string())


_loaded: dict[int, ByteBpe] = {}


def _shared(spec) -> ByteBpe:
    """One vocabulary per worker process, kept between tasks."""
    text = spec.value
    if (key := hash(text)) not in _loaded:
        _loaded.clear()
        _loaded[key] = ByteBpe(text)
    return _loaded[key]


def read_vocabulary(spark: SparkSession, path: str):
    """Broadcast a vocabulary file (a few MB, whatever the data) to the executors."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def encode(texts: Column, vocabulary) -> Column:
    """Column of token ids (array of int) of a text column; null gives an empty list."""
    @F.arrow_udf("array<int>")
    def encode_column(column: pa.Array) -> pa.Array:
        return _shared(vocabulary).encode_texts(column)
    return encode_column(texts)


def decode(ids: Column, vocabulary) -> Column:
    """Column of texts of a column of token ids."""
    @F.arrow_udf("string")
    def decode_column(column: pa.Array) -> pa.Array:
        return _shared(vocabulary).decode_ids(column)
    return decode_column(ids)


def encode_and_decode(docs: DataFrame, path: str) -> DataFrame:
    """Add ``token_ids`` and ``decoded`` to documents with a ``text`` column.

    Every row is kept as it is, repeated rows and null ids too; a null or empty text has no
    tokens and decodes to an empty text. Existing columns of those two names are replaced.
    """
    vocabulary = read_vocabulary(docs.sparkSession, path)

    @F.arrow_udf("struct<token_ids: array<int>, decoded: string>")
    def both(texts: pa.Array) -> pa.Array:
        bpe = _shared(vocabulary)
        ids = bpe.encode_texts(texts)
        return pa.StructArray.from_arrays([ids, bpe.decode_ids(ids)], ["token_ids", "decoded"])

    return (docs.withColumn("_coded", both("text")).withColumn("token_ids", F.col("_coded.token_ids"))
            .withColumn("decoded", F.col("_coded.decoded")).drop("_coded"))
