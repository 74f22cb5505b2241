"""Encoding by recursive queries against the tokenizer library."""

import base64
import os

import numpy as np
import pytest
import tiktoken

from kpiloom.llm import bpe, recursive_bpe
from tokenizers import Tokenizer

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(1)
    odd = [None, "", " \n\n", "x" * 65, "x" * 50_000, "ab" * 60, "日本語" * 60, "it's 'll 12 ½ \x85 end\n\n", "a<|endoftext|>b", "՘a \U0001f600\x00"]
    letters = "".join(map(chr, rng.integers(97, 123, 500)))
    return [*odd, letters, *("".join(rng.choice(list("abcdeth \n'.,1éд"), rng.integers(1, 90))) for _ in range(600))]


def test_ids_equal_the_library_and_decode_to_the_text(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate([*texts, texts[4]])], "doc_id long, text string, decoded string").repartition(3)
    coded = recursive_bpe.encode(docs, path).persist()
    got = coded.collect()
    assert len(got) == len(texts) + 1
    for r in got:
        assert np.frombuffer(r.token_ids, "<u4").tolist() == library.encode_ordinary(r.text or "")
        assert r.decoded == (r.text or "").encode()
    again = recursive_bpe.decode(coded.select("doc_id", "text", "token_ids"), path).collect()
    assert all(r.decoded == (r.text or "").encode() for r in again) and len(again) == len(got)
    assert recursive_bpe.encode(docs.limit(0), path).count() == 0


def test_words_of_any_length_are_encoded_as_the_library_does(texts):
    path = bpe.tokenizer_path(os.environ["TOKENIZER_DIR"])
    with open(path, encoding="utf-8") as f:
        ours, library = bpe.ByteBpe(f.read()), Tokenizer.from_file(path)
    for text in (t or "" for t in texts):  # one by one, so that a long word comes alone and after others
        ids = ours.encode_texts(bpe.pa.array([text]))
        assert ids.to_pylist() == [library.encode(text, add_special_tokens=False).ids]
        assert ours.decode_ids(ids).to_pylist() == [text]
