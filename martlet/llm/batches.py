"""Hand texts to vectorised Python code in slices of bounded size."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

# Working arrays take some tens of bytes per byte of text. A longer text is never cut.
MAX_SLICE_BYTES = 1 << 20
# What a row counts beside its text, so that a slice of empty texts is bounded too.
ROW_OVERHEAD_BYTES = 512


def sanitize_utf8(name: str) -> Column:
    """Column ``name`` as Python can decode it: null is empty and broken UTF-8 becomes U+FFFD."""
    return make_valid_utf8(coalesce(col(name), lit(""))).alias(name)


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Consecutive ranges of rows, each holding its first text and under ``SLICE_BYTES`` more."""
    ends = np.cumsum(
        pc.binary_length(texts).to_numpy().astype(np.int64) + ROW_OVERHEAD_BYTES
    )
    cuts = np.flatnonzero(np.diff(ends // MAX_SLICE_BYTES)) + 1
    return (slice(*bounds) for bounds in pairwise([0, *cuts.tolist(), len(texts)]))


def map_texts(
    compute: Callable[[pa.Array], pa.Array], returns: str, name: str = "text"
) -> Column:
    """The value of type ``returns`` that ``compute`` gives for each text in column ``name``."""

    def in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute(texts[rows]) for rows in iter_text_slices(texts)]
        )

    return arrow_udf(in_slices, returns)(sanitize_utf8(name))


def compress_bytes(data: bytes) -> bytes:
    """``data`` packed for a shuffle, whose own fast codec saves little on prose or hashes."""
    return len(data).to_bytes(4) + pa.compress(data, "zstd", asbytes=True)


def decompress_bytes(data: bytes) -> bytes:
    return pa.decompress(data[4:], int.from_bytes(data[:4]), "zstd", asbytes=True)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words between ASCII white space, in order, and the row that each one is from."""
    pieces = pc.ascii_split_whitespace(texts)
    words = pieces.flatten()
    real = pc.not_equal(pc.binary_length(words), 0)
    return words.filter(real), pc.list_parent_indices(pieces).filter(real).to_numpy()


def dense_ids(values: pa.Array | np.ndarray) -> np.ndarray:
    """Number the distinct ``values`` from 0, in order of first appearance."""
    array = pa.array(values) if isinstance(values, np.ndarray) else values
    return array.dictionary_encode().indices.to_numpy().astype(np.int64)


def find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and exclusive ends of the stretches in which ``flags`` is true."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2], edges[1::2]


def window_coverage_mask(starts: np.ndarray, width: int) -> np.ndarray:
    """Which positions lie in a window of ``width`` that begins where ``starts`` is true."""
    covered = starts.copy()
    for shift in range(1, width):
        covered[shift:] |= starts[:-shift]
    return covered
