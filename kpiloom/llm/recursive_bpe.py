"""Byte-level BPE as recursive queries over tables of tokens.

Each task keeps an embedded DuckDB database with two tables: the vocabulary, and every pair of
tokens that merges. The distinct words of a batch become rows (word, position, token), at first one
per byte. A recursive query joins neighbouring rows with the merge table and contracts the
leftmost pair of lowest rank in every word, until no word has a pair left. An ordered aggregation
puts the tokens' bytes together again.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from kpiloom.llm.pieces import character_classes, split_pieces
from kpiloom.llm.words import gather, hash_ranges, text_chunks

KNOWN_WORDS = 1_000_000  # a task forgets its words beyond this number
QUERY_BYTES = 1 << 20    # bytes of words that one query takes at most, but for longer words
SHORT = 64               # bytes of a short word

# Both queries keep the tokens of all words as rows and end a word (done) when no pair of it merges.
# Short words: one contraction a step. A row's place is its word times 256 plus its position. The
# merge table's ``made`` puts rank, position (added here), size of the left token and size of both
# into one integer, so that its minimum is the leftmost pair of lowest rank.
ENCODE_SHORT = """
with recursive single as (select word, id from words join vocabulary using (bytes)),
steps(place, id, size, done) as (
    (select word * 256, id, 0, true from single union all
     select word * 256 + pos, id, 1, false from letters anti join single using (word))
    union all
    (with best as (
        select s.place >> 8 as word, min(made + ((s.place & 255) << 16)) as pair
        from steps s join steps n on n.place = s.place + s.size join short_merges on halves = (s.id << 24) + n.id
        where not s.done group by 1)
    select place, case when place & 255 = (pair >> 16) & 255 then pair >> 24 else id end,
           case when place & 255 = (pair >> 16) & 255 then pair & 255 else size end, pair is null
    from steps left join best on word = place >> 8
    where not done and (pair is null or place & 255 <> ((pair >> 16) & 255) + ((pair >> 8) & 255)))
)
select list({'id': id, 'bytes': bytes} order by place) as tokens
from steps join vocabulary using (id) where done group by place >> 8 order by place >> 8"""

# Long words: all pairs of lowest rank at once, from left to right; in a run of equal tokens every
# second one. Only the leftmost contracts where its result could merge again at a lower rank.
ENCODE_LONG = """
with recursive single as (select word, id from words join vocabulary using (bytes)),
steps(word, pos, id, done) as (
    (select word, 0, id, true from single union all
     select word, pos, id, false from letters anti join single using (word))
    union all
    (with pairs as (
        select word, pos, id, lead(id) over near as b, lead(pos) over near as after
        from steps where not done window near as (partition by word order by pos)),
    ranked as (select p.*, whole, early, min(whole) over (partition by word) as least
               from pairs p left join merges m on m.a = p.id and m.b = p.b),
    hits as (select word, pos, after, whole, early, row_number() over near as n, lag(after) over near as reached
             from ranked where whole = least window near as (partition by word order by pos)),
    runs as (select *, n - max(case when reached is distinct from pos then n end) over (partition by word order by pos) as nth
             from hits),
    taken as (select word, pos, after, whole from runs where case when early then n = 1 else nth % 2 = 0 end)
    select r.word, r.pos, coalesce(t.whole, r.id), least is null
    from ranked r left join taken t on t.word = r.word and t.pos = r.pos
         anti join taken d on d.word = r.word and d.after = r.pos)
)
select list({'id': id, 'bytes': bytes} order by pos) as tokens
from steps join vocabulary using (id) where done group by word order by word"""

DECODE_TEXTS = """
select text, list(bytes order by pos) as tokens
from coded join vocabulary using (id) group by text order by text"""


class RecursiveBpe:
    """One vocabulary as database tables, with the words encoded so far."""

    def __init__(self, ranks: str):
        vocabulary = {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}
        merges = [(vocabulary[token[:cut]], vocabulary[token[cut:]], whole) for token, whole in vocabulary.items()
                  for cut in range(1, len(token)) if token[:cut] in vocabulary and token[cut:] in vocabulary]
        a, b, whole = (np.array(column, np.int32) for column in zip(*merges))
        early = np.zeros(max(vocabulary.values()) + 1, bool)
        for part in (a, b):
            early[part[whole < part]] = True
        self.byte_ids = np.array([vocabulary[bytes([b])] for b in range(256)])
        self.classes = character_classes()
        self.db = duckdb.connect(config={"threads": 1})
        self._table("vocabulary", id=pa.array(vocabulary.values(), pa.int64()), bytes=pa.array(vocabulary, pa.binary()))
        self._table("merges", a=a, b=b, whole=whole, early=early[whole])
        self.db.execute(f"""create table short_merges as
            select (a::bigint << 24) + b as halves, (whole::bigint << 24) + (octet_length(l.bytes) << 8) + octet_length(w.bytes) as made
            from merges join vocabulary l on l.id = a join vocabulary w on w.id = whole where octet_length(w.bytes) <= {SHORT}""")
        self._reset()

    def _table(self, name: str, **columns) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"create or replace table {name} as select * from given")
        self.db.unregister("given")

    def _reset(self) -> None:
        self.known: dict[int, int] = {}
        # All words' ids and bytes, one after the other, and where each word's end.
        self.words = {kind: (np.empty(0, of), np.zeros(1, np.int64)) for kind, of in (("id", np.uint32), ("byte", np.uint8))}

    def encode_words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Append the tokens of new words, and the bytes those stand for, to the known ones."""
        sizes = ends - starts
        order = np.argsort(sizes > SHORT, kind="stable")
        after = np.concatenate([[0], np.cumsum(sizes[order])])
        n_short, first = int((sizes <= SHORT).sum()), 0
        ids, texts, n_ids, n_bytes = [], [], [], []
        while first < len(order):
            last = max(int(np.searchsorted(after, after[first] + QUERY_BYTES, "right")) - 1, first + 1)
            last = min(last, n_short if first < n_short else len(order))
            words = order[first:last]
            letters = gather(data, starts[words], sizes[words])
            offsets = np.concatenate([[0], np.cumsum(sizes[words])])
            self._table("words", word=np.arange(len(words)), bytes=pa.Array.from_buffers(
                pa.large_binary(), len(words), [None, pa.py_buffer(offsets), pa.py_buffer(letters)]))
            self._table("letters", word=np.repeat(np.arange(len(words)), sizes[words]),
                        pos=np.arange(len(letters)) - np.repeat(offsets[:-1], sizes[words]), id=self.byte_ids[letters])
            found = self.db.sql(ENCODE_SHORT if first < n_short else ENCODE_LONG).to_arrow_table()["tokens"].combine_chunks()
            tokens = found.flatten()
            n_ids.append(found.value_lengths().to_numpy())
            ids.append(tokens.field("id").to_numpy().astype(np.uint32))
            spelled = np.concatenate([[0], np.cumsum(pc.binary_length(tokens.field("bytes")).to_numpy())])
            n_bytes.append(np.diff(spelled[np.concatenate([[0], np.cumsum(n_ids[-1])])]))
            texts.append(np.frombuffer(b"".join(tokens.field("bytes").to_pylist()), np.uint8))
            first = last
        # Back from the order of the queries to the order of the words.
        back = np.argsort(order, kind="stable")
        for kind, values, counts in (("id", ids, n_ids), ("byte", texts, n_bytes)):
            counts = np.concatenate(counts)
            ends = np.cumsum(counts)
            values = gather(np.concatenate(values), (ends - counts)[back], counts[back])
            known, known_ends = self.words[kind]
            self.words[kind] = (np.concatenate([known, values]), np.concatenate([known_ends, known_ends[-1] + np.cumsum(counts[back])]))

    def encode_texts(self, texts: pa.Array) -> Iterator[tuple[int, pa.Array, pa.Array]]:
        """(index of the first text, ids, decoded bytes) of some texts at a time. Ids are
        unsigned 32-bit integers, lowest byte first. A null text is empty."""
        if len(self.known) > KNOWN_WORDS:
            self._reset()
        chunks, new, sizes = [], [], []
        for first, words in text_chunks(texts, scan=False):
            begins, stops = split_pieces(words.data, words.offsets, self.classes)
            distinct, at, back = np.unique(hash_ranges(words.data, begins, stops), return_index=True, return_inverse=True)
            before = len(self.known)
            index = np.array([self.known.setdefault(h, len(self.known)) for h in distinct.tolist()], np.int64)
            fresh = at[index >= before]  # in the order of their numbers
            sizes.append((stops - begins)[fresh])
            new.append(gather(words.data, begins[fresh], sizes[-1]))
            chunks.append((first, index[back].astype(np.int32), np.searchsorted(begins, words.offsets)))
        if sum(map(len, new)):
            sizes = np.concatenate(sizes)
            self.encode_words(np.concatenate(new), np.cumsum(sizes) - sizes, np.cumsum(sizes))
        for first, word, bounds in chunks:
            yield first, *(self._joined(*self.words[kind], word, bounds) for kind in ("id", "byte"))

    @staticmethod
    def _joined(values: np.ndarray, ends: np.ndarray, word: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """The values of each text's words, one after the other, as bytes."""
        sizes = (ends[1:] - ends[:-1])[word]
        total = np.concatenate([[0], np.cumsum(sizes)])[bounds] * values.itemsize
        return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [
            None, pa.py_buffer(total), pa.py_buffer(gather(values, ends[word], sizes))]).cast(pa.binary())

    def decode_texts(self, token_ids: pa.Array) -> pa.Array:
        """The bytes that each text's ids stand for; null ids are an empty text."""
        parts = [np.frombuffer(ids or b"", "<u4") for ids in token_ids.to_pylist()]
        text = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
        self._table("coded", text=text, pos=np.arange(len(text)), id=np.concatenate([np.empty(0, np.uint32), *parts]).astype(np.int32))
        found = self.db.sql(DECODE_TEXTS).to_arrow_table()
        texts = dict(zip(found["text"].to_pylist(), map(b"".join, found["tokens"].to_pylist())))
        return pa.array([texts.get(i, b"") for i in range(len(parts))], pa.binary())


_loaded: dict[int, RecursiveBpe] = {}


def _shared(ranks) -> RecursiveBpe:
    """One database per worker process, kept between tasks."""
    if (key := hash(ranks.value)) not in _loaded:
        _loaded.clear()
        _loaded[key] = RecursiveBpe(ranks.value)
    return _loaded[key]


def _with_columns(rows: DataFrame, path: str, added: dict[str, T.DataType], compute) -> DataFrame:
    """Replace or add columns that ``compute`` derives from record batches with the vocabulary."""
    spark = rows.sparkSession
    with open(path, encoding="ascii") as f:
        ranks = spark.sparkContext.broadcast(f.read())  # a few MB, whatever the data
    kept = [c for c in rows.columns if c not in added]
    schema = T.StructType([rows.schema[c] for c in kept] + [T.StructField(name, kind) for name, kind in added.items()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, *columns in compute(_shared(ranks), batch):
                part = batch.slice(first, len(columns[0]))
                yield pa.RecordBatch.from_arrays([*(part[c] for c in kept), *columns], [*kept, *added])

    return rows.mapInArrow(run, schema)


def encode(docs: DataFrame, path: str) -> DataFrame:
    """Add ``token_ids`` and ``decoded`` to documents with a ``text`` column.

    ``path`` names a rank file (a base64 token and its rank per line). ``token_ids`` holds unsigned
    32-bit ids, lowest byte first; ``decoded`` the bytes that these ids stand for. Every row is
    kept, repeated ones too; a null or empty text has no tokens and decodes to no bytes. Existing
    columns of those two names are replaced.
    """
    return _with_columns(docs, path, {"token_ids": T.BinaryType(), "decoded": T.BinaryType()},
                         lambda bpe, batch: bpe.encode_texts(batch["text"]))


def decode(coded: DataFrame, path: str) -> DataFrame:
    """Add ``decoded``, the bytes that the ids in ``token_ids`` stand for, to each row."""
    return _with_columns(coded, path, {"decoded": T.BinaryType()}, lambda bpe, batch: [(0, bpe.decode_texts(batch["token_ids"]))])
