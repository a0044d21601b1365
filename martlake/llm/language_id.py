"""Language identification with a string kernel.

Two texts are as similar as the n-grams they both hold: the kernel is the blended spectrum of
UTF-8 byte n-grams by presence, divided by the texts' norms. One ridge regression per language is
fitted on the kernel values between labelled texts and a few landmark texts (Nyström). As the
kernel is a product of presence vectors, landmarks and weights multiply out to one matrix of
n-grams by languages, and a batch of documents is scored by a single matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.llm.names import unused
from martlake.llm.words import slices, utf8_bytes

# Labelled texts used per language, on average, and how many of all are landmarks.
TEXTS_PER_LANGUAGE = 300
LANDMARKS = 256
RIDGE = 1e-3
GRAM_BYTES = (1, 2, 3, 4)
SLOTS = 1 << 15
UNDETERMINED = "und"

_BYTES = np.arange(256)
# Lower-case letters and non-ASCII bytes stay; everything else is one kind of gap.
_FOLDED = np.where((_BYTES >= 97) & (_BYTES <= 122) | (_BYTES >= 128), _BYTES,
                   np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, 32)).astype(np.uint32)


class LanguageModel(NamedTuple):
    """``weights``: a column of n-gram weights for each of ``languages``."""

    languages: list[str]
    weights: np.ndarray


def _presence(column: pa.Array) -> Iterator[np.ndarray]:
    """For every 128 rows, a table of rows by n-gram slots with 1 where the text has the n-gram."""
    data, rows = utf8_bytes(column)
    data = _FOLDED[data]
    for at in range(0, len(column), 128):
        ends = rows[at:at + 129]
        part = data[ends[0]:ends[-1]]
        base = np.repeat(np.arange(len(ends) - 1) * SLOTS, np.diff(ends))
        left = np.repeat(ends[1:] - ends[0], np.diff(ends)) - np.arange(len(part))
        seen = np.zeros((len(ends) - 1) * SLOTS, np.uint8)
        gram = np.zeros(len(part), np.uint32)
        for size in GRAM_BYTES:
            shifted = part[size - 1:]
            gram = (gram[:len(shifted)] << np.uint32(8)) | shifted
            slot = ((gram + np.uint32(size)) * np.uint32(2654435761)) >> np.uint32(17)
            whole = left[:len(shifted)] >= size
            seen[base[:len(shifted)][whole] + slot[whole]] = 1
        yield seen.reshape(-1, SLOTS)


def _sample(labelled: DataFrame, per_language: int) -> DataFrame:
    """About ``per_language`` different texts of each language, chosen by their hashes."""
    counts = labelled.select("lang", F.xxhash64("text")).distinct().groupBy("lang").count()
    chance = F.least(F.lit(1.0), per_language / F.col("count"))
    part = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)
    return labelled.join(counts, "lang").where(part < chance) \
        .select("lang", "text").distinct()


def train_language_model(labelled: DataFrame, per_language: int = TEXTS_PER_LANGUAGE,
                         landmarks: int = LANDMARKS) -> LanguageModel:
    """Fit on the non-null ``text`` and ``lang`` of ``labelled``.

    About ``per_language`` texts of each language reach the driver, as bit sets of their n-grams
    (4 KB each, however long the text), and are spread out in blocks. There are at least eight
    landmarks for each language. Without labelled texts the model knows no language.
    """
    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            packed = [row.tobytes() for seen in _presence(batch.column("text"))
                      for row in np.packbits(seen, axis=1)]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(packed, pa.binary())],
                                             names=["lang", "bits"])

    known = labelled.select("lang", "text").where("lang IS NOT NULL AND text IS NOT NULL")
    rows = sorted((r.lang, bytes(r.bits)) for r in
                  _sample(known, per_language).mapInArrow(bits, "lang string, bits binary").collect())
    languages = sorted({lang for lang, _ in rows})
    if not rows:
        return LanguageModel([], np.zeros((SLOTS, 0), np.float32))

    def spread(some: list[tuple[str, bytes]]) -> np.ndarray:
        seen = np.unpackbits(np.frombuffer(b"".join(b for _, b in some), np.uint8)
                             .reshape(len(some), -1), axis=1).astype(np.float32)
        return seen / np.sqrt(np.maximum(seen.sum(1, keepdims=True), 1))

    targets = np.where(np.array([lang for lang, _ in rows])[:, None] == languages, 1.0, -1.0)
    many = min(max(landmarks, 8 * len(languages)), len(rows))
    chosen = spread([rows[k] for k in np.linspace(0, len(rows) - 1, many).astype(int)])
    kernel = np.concatenate([spread(rows[k:k + 512]) @ chosen.T
                             for k in range(0, len(rows), 512)]).astype(np.float64)
    among = (chosen @ chosen.T).astype(np.float64)
    # Every language counts alike, whatever its number of texts.
    share = 1 / np.array([sum(x == lang for x, _ in rows) for lang, _ in rows])[:, None]
    left = kernel.T @ (share * kernel) + RIDGE * among + 1e-9 * np.eye(len(among))
    weights = np.linalg.solve(left, kernel.T @ (share * targets))
    return LanguageModel(languages, (chosen.T @ weights).astype(np.float32))


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``documents`` with lang_pred and score, judged by the whole ``text`` alone.

    ``score`` is the winning regression's value, moved from -1..1 to 0..1: above 0.5 that
    classifier takes the text for its own language. Texts that are null or hold no letter are
    ``und`` with score 0, as is every text if the model knows no language. Repeated rows are each
    judged. Other columns are kept, except any of the two names.
    """
    languages, weights = model
    added = ["lang_pred", "score"]
    names = [c for c in documents.columns if c not in added]
    has_letter = unused(documents, "has_letter")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            written = batch.column(has_letter).to_numpy(zero_copy_only=False).astype(bool)
            best, score = np.full(len(batch), UNDETERMINED, object), np.zeros(len(batch))
            if languages:
                values = np.concatenate([
                    seen.astype(np.float32) @ weights
                    / np.sqrt(np.maximum(seen.sum(1, dtype=np.float32), 1))[:, None]
                    for seen in _presence(batch.column("text"))]).astype(np.float64)
                best[written] = np.array(languages, object)[values.argmax(1)][written]
                score[written] = np.clip((1 + values.max(1)) / 2, 0, 1)[written]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), pa.array(best, pa.string()), pa.array(score)],
                names=[*names, *added])

    rows = documents.select(*names)
    schema = rows.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return rows.withColumn(has_letter, F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))) \
        .mapInArrow(judge, schema)
