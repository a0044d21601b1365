"""Byte-pair encoding of whole text columns, cut at forced boundaries, and decoding.

Merges only ever join bytes that stand side by side in some token. Wherever a text has two bytes in
a row that no token of the vocabulary holds side by side, every encoding has a boundary. Cutting
there leaves short fragments that are encoded independently and put together again; a fragment that
occurs often is encoded once. The end of a word counts as a byte of its own, so words are told apart
by the same rule.

The vocabulary is a ``tokenizers`` file whose tokens mark the ends of words and hold no white space.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from martlake.llm.words import SOLID_BYTES, slices, split_words

# Text encoded at once; most words of a slice recur in it.
SLICE_BYTES = 8 << 20
# Fragments whose ids a task remembers.
MEMORY_FRAGMENTS = 200_000

VOCABULARY = "word_bpe_49k.json"
WORD_END = b" "
_PART_END = b"\n"
# UTF-8 has no bytes from here on, so they can stand for special tokens.
_FIRST_SPECIAL = 0xF8

# Parts with other characters, or with what may be a special token, are normalised one by one.
_UNUSUAL = "[^\\x00-\\x7F\\x{C0}-\\x{17F}]|<\\|"
# The vocabulary's own split into words, for lower-case ASCII and accented Latin letters.
_LATIN = "a-z\xc0-\xd6\xd8-\xf6\xf8-ſ"
_WORDS = re.compile(f"'(?:s|t|re|ve|m|ll|d)|[{_LATIN}]+|[0-9]|[^{_LATIN}0-9\n]+")


# The library must give this text the same ids, or its vocabulary has other rules.
_SAMPLE = "It'S 12 ÉTÉS, don't?!  xYz\nÑ中 _a"


def read_vocabulary(path: str | None = None) -> str:
    """The tokenizer file's text, to be sent to the tasks (1.7 MB).

    ``path`` is a tokenizer file, by default ``word_bpe_49k.json`` in ``TOKENIZER_DIR``.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY),
              encoding="utf-8") as file:
        return file.read()


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte, and the byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}


class ForcedBoundaryEncoder:
    """Token ids of text columns, without special tokens of its own."""

    def __init__(self, vocabulary: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        rules = json.loads(vocabulary)
        suffix = rules["model"].get("end_of_word_suffix")
        specials = {t["content"]: t["id"] for t in rules["added_tokens"]}
        if not suffix or rules["decoder"] or len(specials) > 256 - _FIRST_SPECIAL:
            raise ValueError("the vocabulary must mark word ends, join tokens by a blank and have "
                             f"at most {256 - _FIRST_SPECIAL} special tokens")
        self._library = Tokenizer.from_str(vocabulary)
        self.size = 1 + max(self._library.get_vocab().values())
        rules["model"]["end_of_word_suffix"] = None
        self._whole_words = self._library.model.tokenize
        self._word_starts = Tokenizer.from_str(json.dumps(rules)).model.tokenize

        self._bytes = _byte_letters()
        self._letters = {b: c for c, b in self._bytes.items()}
        special_bytes = [bytes([_FIRST_SPECIAL + n]) for n in range(len(specials))]
        self._special_bytes = dict(zip(specials, special_bytes))
        self._whole_fragments = dict(zip(special_bytes, ([i] for i in specials.values()))) | {_PART_END: []}
        self._specials = re.compile("(" + "|".join(map(re.escape, specials)) + ")" if specials else "(?!)")
        self._ids = lru_cache(MEMORY_FRAGMENTS)(self._encode_fragment)
        self._joined = np.zeros((256, 256), bool)
        for token in rules["model"]["vocab"]:
            word = token.removesuffix(suffix)
            spelled = self._spelled(word) + WORD_END * (word != token)
            for pair in zip(spelled, spelled[1:]):
                self._joined[pair] = True
        if self.encode(pa.array([_SAMPLE]))[0].as_py() != self._library.encode(
                _SAMPLE, add_special_tokens=False).ids:
            raise ValueError("the vocabulary must lower-case texts and split them at other marks")

    def _spelled(self, word: str) -> bytes:
        return bytes(map(self._bytes.__getitem__, word))

    def _unusual(self, part: str) -> bytes:
        """The words of one part, normalised and split by the library."""
        out = b""
        for text in self._specials.split(part):
            if text in self._special_bytes:
                out += self._special_bytes[text]
            elif text:
                normal = self._library.normalizer.normalize_str(text)
                for word, _ in self._library.pre_tokenizer.pre_tokenize_str(normal):
                    out += self._spelled(word) + WORD_END
        return out

    def _stream(self, parts: pa.Array) -> bytes:
        """The words of all parts, each word and each part with its end mark."""
        parts = parts.cast(pa.large_string())
        unusual = pc.match_substring_regex(parts, _UNUSUAL)
        usual = pc.if_else(unusual, "", parts).to_pylist()
        stream = _WORDS.sub(r"\g<0> ", "\n".join([*usual, ""]).lower()).encode()
        if not pc.any(unusual).as_py():
            return stream
        lines = stream.split(_PART_END)
        for k in np.flatnonzero(unusual):
            lines[k] = self._unusual(parts[k].as_py())
        return _PART_END.join(lines)

    def _encode_fragment(self, fragment: bytes) -> list[int]:
        if fragment in self._whole_fragments:
            return self._whole_fragments[fragment]
        merge = self._whole_words if fragment.endswith(WORD_END) else self._word_starts
        word = "".join(map(self._letters.__getitem__, fragment.removesuffix(WORD_END)))
        return [token.id for token in merge(word)]

    def _encode_parts(self, parts: pa.Array) -> pa.ListArray:
        data = np.frombuffer(self._stream(parts), np.uint8)
        cuts = np.append(True, ~self._joined[data[:-1], data[1:]])[:len(data)]
        starts = np.flatnonzero(cuts)
        fragments = pa.Array.from_buffers(pa.large_binary(), len(starts), [
            None, pa.py_buffer(np.append(starts, len(data)).astype(np.int64)), pa.py_buffer(data)])
        coded = fragments.dictionary_encode()
        ids = list(map(self._ids, coded.dictionary.to_pylist()))
        lists = pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, ids)], dtype=np.int32),
            np.fromiter(chain.from_iterable(ids), np.int32))
        # A part is the fragments up to its end mark.
        ends = np.flatnonzero(data[starts] == _PART_END[0]) + 1
        return _joined_lists(lists, coded.indices, np.append(0, ends))

    def encode(self, column: pa.Array) -> pa.ListArray:
        """The ids of every text; null and empty texts have none."""
        words = split_words(column, SOLID_BYTES, lower=False)
        return _joined_lists(self._encode_parts(words.distinct), pa.array(words.codes), words.first)

    def encode_flat(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's begin."""
        lists = self.encode(column)
        return lists.values.to_numpy(), lists.offsets.to_numpy().astype(np.int64)


def _joined_lists(lists: pa.ListArray, order: pa.Array, first: np.ndarray) -> pa.ListArray:
    """Row k joins the ``lists`` that ``order`` names from place first[k] to first[k + 1]."""
    taken = lists.take(order)
    ends = taken.offsets.to_numpy()
    return pa.ListArray.from_arrays(pa.array(ends[first]), taken.values)


def encode_texts(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """(doc_id, ids): the token ids of every whole text, no special tokens added.

    ``vocabulary`` is the path of a tokenizer file, by default the one in ``TOKENIZER_DIR``. Null and
    empty texts have no ids. Repeated rows and rows without a doc_id are encoded like any other;
    other columns are ignored. Special tokens that stand in a text get their id.
    """
    tokenizer_file = read_vocabulary(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ForcedBoundaryEncoder(tokenizer_file)
        for batch in slices(batches, size=SLICE_BYTES):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), encoder.encode(batch.column("text"))],
                names=["doc_id", "ids"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, ids array<int>")


def decode_ids(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``encoded`` (doc_id, ids) with the ``text`` of its ids: their tokens, joined by blanks.

    Null ids give a null text, and no ids an empty one. Every id must be one of the vocabulary.
    """
    tokenizer_file = read_vocabulary(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = Tokenizer.from_str(tokenizer_file)
        by_id = pa.array(map(tokens.id_to_token, range(tokens.get_vocab_size())))
        for batch in batches:
            ids = batch.column("ids")
            spelled = pa.ListArray.from_arrays(ids.offsets, by_id.take(ids.values), mask=ids.is_null())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), ids, pc.binary_join(spelled, " ")],
                names=["doc_id", "ids", "text"])

    rows = encoded.select("doc_id", "ids")
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {id_type}, ids array<int>, text string")
