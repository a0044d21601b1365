"""Forced-boundary encoding against the tokenizer library, text by text."""

import hashlib
import json
import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from martlake.llm import bpe, jobs
from martlake.llm.bpe import VOCABULARY, read_vocabulary

# Made-up texts from letters, marks, odd blanks, special tokens and characters of several scripts.
MARKS = [*"abzABZ01 .,;:!?'’\"-_|<>\n\t\x00\x01\x1c\x1f\x85\xa0éÉßñ÷×ŒŉſΣςİK̈中한𝄞🙂…“²½ªµ", "'s", "'LL",
         "<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>", "the", "   "]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def _ids(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_ids_equal_those_of_the_library(library):
    rng = np.random.default_rng(4)
    texts = ["".join(rng.choice(MARKS, rng.integers(30))) for _ in range(5000)]
    texts += [None, "", "a" * 5000, "the cat " * 40_000, "q" * 50 + "中" * 50]
    encoder = bpe.ForcedBoundaryEncoder(read_vocabulary())
    for text, ids in zip(texts, encoder.encode(pa.array(texts)).to_pylist()):
        assert ids == _ids(library, text), text
    assert encoder.encode(pa.array([], pa.string())).to_pylist() == []


def test_boundaries_are_cut_where_no_token_joins_two_bytes(library):
    encoder = bpe.ForcedBoundaryEncoder(read_vocabulary())
    seen = []
    encoder._ids = lambda fragment: seen.append(fragment) or encoder._encode_fragment(fragment)
    assert encoder.encode(pa.array(["on zqxjv on"])).to_pylist() == [_ids(library, "on zqxjv on")]
    assert b"on " in seen and b"zqxjv " not in seen and len(seen) == len(set(seen))


def test_rows_are_encoded_and_decoded(spark, library):
    rows = [(1, "It's 12.5% of Été!", "x"), (1, "It's 12.5% of Été!", "x"), (2, None, None), (None, "", "y"),
            (3, "long " * 60_000, "z")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = bpe.decode_ids(bpe.encode_texts(frame)).collect()
    want = [(i, _ids(library, t), library.decode(_ids(library, t), skip_special_tokens=False))
            for i, t, _ in rows]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert bpe.decode_ids(bpe.encode_texts(frame.limit(0))).count() == 0
    unknown = spark.createDataFrame([(1, None), (2, [])], "doc_id long, ids array<int>")
    assert {r.doc_id: r.text for r in bpe.decode_ids(unknown).collect()} == {1: None, 2: ""}


def test_other_kinds_of_vocabulary_are_refused():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with pytest.raises(ValueError, match="word ends"):
        bpe.ForcedBoundaryEncoder(read_vocabulary(path))
    rules = json.loads(read_vocabulary())
    rules["normalizer"]["normalizers"].pop()  # the one that lower-cases
    with pytest.raises(ValueError, match="lower-case"):
        bpe.ForcedBoundaryEncoder(json.dumps(rules))


def test_digests_of_all_documents(spark, sf0001, library):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    got = {r.doc_id: r for r in jobs.encoded_texts(spark, sf0001).collect()}
    assert got.keys() == texts.keys()
    for doc_id, text in texts.items():
        ids = _ids(library, text)
        decoded = library.decode(ids, skip_special_tokens=False)
        assert tuple(got[doc_id])[1:] == (
            len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
            hashlib.sha256(decoded.encode()).hexdigest())
