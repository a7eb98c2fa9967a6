"""Identify languages with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter has a random vector of +1 and -1. An n-gram's vector binds its letters' vectors by
element-wise multiplication, each rotated by its distance from the end. A profile bundles (sums)
the n-gram vectors of a text or language, and each text is assigned the language with the highest
cosine similarity. N-grams are weighted by the square root of their count so that a few frequent
ones do not dominate.

Letter vectors are derived by hashing, so any script works and tasks need no shared lookup table.
"""

import hashlib
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array, struct

from martlet.llm.batches import dense_ids, map_texts, sanitize_utf8, iter_text_slices
from martlet.llm.corpus import unpack_doc

UNDETERMINED = "und"
# Profiles are collected to the driver and shipped with every task, so their number is capped.
MAX_LANGUAGES = 2000

# Each trigram is packed into one integer as three 21-bit code points.
_ORDER, _CODE_BITS = 3, 21
_GRAMS_AT_ONCE = 2048
_SPACE = ord(" ")


@dataclass(frozen=True)
class LanguageProfiles:
    """Sorted ``languages`` and their profile ``vectors``, one L2-normalised row per language."""

    languages: tuple[str, ...]
    vectors: np.ndarray
    seed: int


def fit_language_profiles(
    docs: DataFrame, dimension: int = 2048, seed: int = 0
) -> LanguageProfiles:
    """Fit one profile per ``lang`` from all of its ``text``.

    Rows with a null language or no letters are ignored; duplicate rows are counted each time.
    N-gram counts are pre-aggregated within each task before the shuffle.
    """
    if dimension < 8 or dimension % 8:
        raise ValueError("the dimension is a positive multiple of 8")

    def sum_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch["lang"].unique()
            lang_ids = dense_ids(batch["lang"])
            ngrams = batch["gram"].to_numpy()
            ngram_counts = batch["count"].to_numpy()
            sums = _sum_ngram_vectors(
                lang_ids, ngrams, ngram_counts, len(languages), dimension, seed
            )
            lang_indices, axis = np.indices(sums.shape).reshape(2, -1)
            columns = (
                languages.take(lang_indices),
                axis,
                sums.astype(np.float64).ravel(),
            )
            yield pa.record_batch(list(columns), ["lang", "axis", "value"])

    labelled = docs.select(col("lang").cast("string"), sanitize_utf8("text")).dropna()
    counts = labelled.mapInArrow(_count_ngrams, "lang string, gram long, count long")
    totals = counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    partial_sums = totals.mapInArrow(
        sum_vectors, "lang string, axis long, value double"
    )
    axis_sums = partial_sums.groupBy("lang", "axis").agg(F.sum("value").alias("value"))
    vector = sort_array(collect_list(struct("axis", "value")))["value"]
    rows = (
        axis_sums.groupBy("lang")
        .agg(vector)
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(rows) > MAX_LANGUAGES:
        raise ValueError(f"column lang has more than {MAX_LANGUAGES} values")
    vectors = np.array([values for _, values in rows], np.float32).reshape(
        -1, dimension
    )
    return LanguageProfiles(
        tuple(language for language, _ in rows), _l2_normalise(vectors), seed
    )


def identify_language(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add or replace ``lang_pred`` and ``lang_score``, its cosine similarity clipped to [0, 1].

    Only ``text`` is read. The result is ``UNDETERMINED`` with score 0 if the text is null or has no
    letters, or if there are no profiles. Ties go to the language that sorts first.
    """
    labels = pa.array([*profiles.languages, UNDETERMINED], pa.string())
    dimension = profiles.vectors.shape[1]

    def predict(texts: pa.Array) -> pa.Array:
        row_ids, ngrams = _extract_ngrams(texts)
        vectors = _l2_normalise(
            _sum_ngram_vectors(
                row_ids, ngrams, None, len(texts), dimension, profiles.seed
            )
        )
        has_no_letters = np.bincount(row_ids, minlength=len(texts)) == 0
        cosines = np.column_stack(
            [vectors @ profiles.vectors.T, np.where(has_no_letters, 2, -2)]
        )
        scores = np.where(has_no_letters, 0.0, cosines.max(axis=1).clip(0, 1))
        return pa.StructArray.from_arrays(
            [labels.take(cosines.argmax(axis=1)), scores.astype(np.float64)],
            ["lang", "score"],
        )

    prediction = map_texts(predict, "lang string, score double")
    rows = docs.select(struct("*").alias("doc"), prediction.alias("found"))
    return unpack_doc(rows, lang_pred=col("found.lang"), lang_score=col("found.score"))


def letter_vector(letter: str, dimension: int, seed: int) -> np.ndarray:
    """Return the deterministic pseudorandom vector of +1 and -1 that represents ``letter``."""
    digest = hashlib.shake_128(f"{seed}:{letter}".encode()).digest(dimension // 8)
    return 1 - 2 * np.unpackbits(np.frombuffer(digest, np.uint8)).astype(np.int8)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lang_ids = dense_ids(batch["lang"])
        for lang_id, language in enumerate(batch["lang"].unique()):
            texts = batch["text"].filter(lang_ids == lang_id)
            for rows in iter_text_slices(texts):
                ngrams, counts = (
                    pa.array(_extract_ngrams(texts[rows])[1]).value_counts().flatten()
                )
                columns = [pa.repeat(language, len(ngrams)), ngrams, counts]
                yield pa.record_batch(columns, ["lang", "gram", "count"])


def _extract_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and packed code of each n-gram, skipping texts with no letters.

    Texts are lower-cased and padded with a space at both ends. Each run of characters other than
    Unicode letters and marks is collapsed to a single space.
    """
    strings = [
        text.lower() if any(map(str.isalpha, text)) else ""
        for text in texts.to_pylist()
    ]
    codes = np.frombuffer(f" {' '.join(strings)} ".encode("utf-32-le"), np.int32)
    row_ids = np.repeat(np.arange(len(strings)), [len(text) + 1 for text in strings])

    counts = np.bincount(codes)
    translation_table = np.full(len(counts), _SPACE)
    letters = [
        code
        for code in np.flatnonzero(counts)
        if unicodedata.category(chr(code))[0] in "LM"
    ]
    translation_table[letters] = letters
    codes = translation_table[codes]
    keep_mask = (codes[1:] != _SPACE) | (codes[:-1] != _SPACE)
    codes = np.concatenate([[_SPACE], codes[1:][keep_mask]])
    row_ids = row_ids[keep_mask]

    # Adjacent texts share a padding space, so an n-gram belongs to the text of its last two codes.
    ngrams = (codes[:-2] << 2 * _CODE_BITS) | (codes[1:-1] << _CODE_BITS) | codes[2:]
    is_same_row = row_ids[:-1] == row_ids[1:]
    return row_ids[1:][is_same_row], ngrams[is_same_row]


def _sum_ngram_vectors(
    owner: np.ndarray,
    ngrams: np.ndarray,
    counts: np.ndarray | None,
    n_groups: int,
    dimension: int,
    seed: int,
) -> np.ndarray:
    """Sum n-gram vectors by group id (``owner``), each weighted by the square root of its count."""
    encoded = pa.array(ngrams).dictionary_encode()
    distinct = encoded.dictionary.to_numpy()
    chunk_ids, offsets = np.divmod(encoded.indices.to_numpy(), _GRAMS_AT_ONCE)
    sums = np.zeros((n_groups, dimension), np.float32)
    for chunk_id, start in enumerate(range(0, len(distinct), _GRAMS_AT_ONCE)):
        vectors = _ngram_vectors(
            distinct[start : start + _GRAMS_AT_ONCE], dimension, seed
        )
        indices = np.flatnonzero(chunk_ids == chunk_id)
        bins = owner[indices] * len(vectors) + offsets[indices]
        totals = np.bincount(
            bins, None if counts is None else counts[indices], n_groups * len(vectors)
        )
        sums += np.sqrt(totals, dtype=np.float32).reshape(n_groups, -1) @ vectors
    return sums


def _ngram_vectors(ngrams: np.ndarray, dimension: int, seed: int) -> np.ndarray:
    product = np.ones((len(ngrams), dimension), np.int8)
    for shift in range(_ORDER):
        codes = (ngrams >> shift * _CODE_BITS) & ((1 << _CODE_BITS) - 1)
        letters, letter_ids = np.unique(codes, return_inverse=True)
        vectors = np.stack(
            [letter_vector(chr(code), dimension, seed) for code in letters]
        )
        product *= np.roll(vectors, shift, axis=1)[letter_ids]
    return product.astype(np.float32)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(min=1e-9)
