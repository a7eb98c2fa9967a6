"""Document-level text statistics used by the quality rules and the quality classifier."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import asin, col, greatest, lit, log, sqrt

from martlet.llm.batches import dense_ids, map_texts, split_words, window_coverage_mask

REPEAT_WINDOW = 3
SHORT_WORD_LENGTH = 3

# Maps each character-count column to the ASCII characters it counts.
CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_stops": ".,;:",
    "n_exclamations": "!?",
}
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_short_words",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *CHARACTER_CLASSES,
)


def text_counts() -> Column:
    """Return a struct of ``COUNT_COLUMNS`` for the ``text`` column, all 0 if the text is null.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. ``n_lines``
    counts non-blank lines, and ``n_dup_lines`` counts those that duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by a trigram that occurs more than once in the text.
    """
    return map_texts(_count, ", ".join(f"{name} long" for name in COUNT_COLUMNS))


def style_features() -> dict[str, Column]:
    """Derive features from ``COUNT_COLUMNS`` that are largely independent of text length.

    To stabilise variance, ratios use the arcsine square root transform and the mean word length
    uses a log transform.
    """

    def asin_ratio(numerator: str, denominator: str) -> Column:
        return asin(sqrt(col(numerator) / greatest(denominator, lit(1))))

    return {
        "word_length": log((col("word_chars") + 1) / (col("n_words") + 1)),
        "short_words": asin_ratio("n_short_words", "n_words"),
        "repeat_words": asin_ratio("n_repeat_words", "n_words"),
        "dup_lines": asin_ratio("n_dup_lines", "n_lines"),
        **{
            name.removeprefix("n_"): asin_ratio(name, "word_chars")
            for name in CHARACTER_CLASSES
        },
    }


def _count(texts: pa.Array) -> pa.Array:
    counts = _word_counts(texts) | _line_counts(texts) | _character_counts(texts)
    return pa.StructArray.from_arrays(
        [counts[name].astype(np.int64) for name in COUNT_COLUMNS], COUNT_COLUMNS
    )


def _word_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    words, row_ids = split_words(texts)
    lengths = pc.utf8_length(words).to_numpy()
    word_ids = dense_ids(words)
    row_word_ids = dense_ids(row_ids * len(words) + word_ids)

    ngram_ids = row_word_ids
    for shift in range(1, REPEAT_WINDOW):
        ngram_ids = dense_ids(ngram_ids[:-1] * len(words) + word_ids[shift:])
    starts = np.flatnonzero(row_ids[: len(ngram_ids)] == row_ids[REPEAT_WINDOW - 1 :])
    is_repeat_start = np.zeros(len(words), bool)
    is_repeat_start[starts] = np.bincount(ngram_ids[starts])[ngram_ids[starts]] > 1

    word_weights = {
        "n_words": None,
        "word_chars": lengths,
        "n_short_words": lengths <= SHORT_WORD_LENGTH,
        "n_distinct_words": _is_first_occurrence(row_word_ids),
        "n_repeat_words": window_coverage_mask(is_repeat_start, REPEAT_WINDOW),
    }
    return {
        name: np.bincount(row_ids, values, len(texts))
        for name, values in word_weights.items()
    }


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    is_non_blank = pc.and_not(
        pc.not_equal(pc.binary_length(lines), 0), pc.ascii_is_space(lines)
    )
    row_ids = pc.list_parent_indices(lines_per_text).filter(is_non_blank).to_numpy()
    row_line_ids = dense_ids(
        row_ids * len(row_ids) + dense_ids(lines.filter(is_non_blank))
    )
    return {
        "n_lines": np.bincount(row_ids, None, len(texts)),
        "n_dup_lines": np.bincount(
            row_ids, ~_is_first_occurrence(row_line_ids), len(texts)
        ),
    }


def _character_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    byte_counts = np.zeros((len(texts), 256), np.int64)
    for row_id, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        byte_counts[row_id] = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    return {
        name: byte_counts[:, list(chars.encode())].sum(axis=1)
        for name, chars in CHARACTER_CLASSES.items()
    }


def _is_first_occurrence(ids: np.ndarray) -> np.ndarray:
    """Return a mask marking the first occurrence of each id. ``ids`` must come from ``dense_ids``."""
    return np.diff(np.maximum.accumulate(ids), prepend=-1) > 0
