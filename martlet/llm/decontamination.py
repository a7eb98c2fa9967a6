"""Find benchmark passages in training text, and remove them or the documents that hold them.

The benchmark's word windows are broadcast as a hash table. Each position of each document probes
it inside the scan, and a hit is verified word by word, so only true hits are shuffled. Only
built-in functions are used.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. An item
shorter than a window is one window; an item or document with a null text has no words.
"""

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    greatest,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from martlet.llm.corpus import (
    document_key,
    joined,
    unpack_doc,
    refresh_n_chars,
    remove_positions,
    word_count,
)
from martlet.operators.keyed import union_all
from martlet.sources.scratch import checkpoint_table

DEFAULT_WINDOW_WORDS = 10
# A benchmark with more windows than fit in this size is broadcast in blocks, with a scan for each.
BROADCAST_BYTES = 64 << 20

_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = DEFAULT_WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Per row of ``docs``: ``doc_id, n_words, n_hit, hit_spans, item_ids``.

    ``benchmark`` has ``item_id`` and ``text``. A word is hit if it lies in any occurrence of an
    item's window. ``hit_spans`` are the maximal ranges of hit words, from 0 and end exclusive.
    ``item_ids`` are distinct and sorted as strings; an item with a null id hits but is not listed.
    Repeated rows and rows with null ids get a result each. Other columns are ignored.
    """
    n_words = word_count(col("text"), f"[^{_SEPARATORS}]+")
    sizes = docs.select(document_key().alias("key"), n_words.alias("n_words"))
    hit = coalesce("hit", array())
    return sizes.join(
        _find_hits(docs, benchmark, window, broadcast_bytes), "key", "left"
    ).select(
        "key.doc_id",
        "n_words",
        size(hit).cast("long").alias("n_hit"),
        _positions_to_ranges(hit).alias("hit_spans"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = DEFAULT_WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """The rows of ``docs`` without a hit word, with all their columns."""
    hits = _find_hits(docs, benchmark, window, broadcast_bytes)
    return unpack_doc(joined(docs, hits.select("key"), "left_anti"))


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = DEFAULT_WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """All rows of ``docs``, less each hit word and the separators after it.

    The rest of a text keeps its spelling, and any ``n_chars`` is updated.
    """
    rows = joined(docs, _find_hits(docs, benchmark, window, broadcast_bytes), "left")
    text = col("doc.text")
    # With a space in front, piece 0 is whatever precedes the first word.
    pieces = split(concat(lit(" "), text), f"(?<=[{_SEPARATORS}])(?=[^{_SEPARATORS}])")
    kept = remove_positions(pieces, transform("hit", lambda position: position + 1))
    cut = substr(array_join(kept, ""), lit(2))
    return refresh_n_chars(
        unpack_doc(rows, text=when(isnull("hit"), text).otherwise(cut))
    )


def _find_hits(
    docs: DataFrame, benchmark: DataFrame, window: int, broadcast_bytes: int
) -> DataFrame:
    """``(key, hit, item_ids)`` of each contaminated document; ``hit`` are word positions."""
    if window < 1:
        raise ValueError("a window holds at least one word")
    windows = checkpoint_table(_benchmark_windows(benchmark, window))
    shortest = windows.agg(F.min(size("expected"))).first()[0]
    blocks = _block_count(windows, broadcast_bytes)
    in_block = [
        windows.filter(pmod("hash", lit(blocks)) == block) for block in range(blocks)
    ]
    found = union_all(
        checkpoint_table(_match_windows(docs, own, shortest or window))
        for own in in_block
    )
    return found.groupBy("key").agg(_sorted_union("hit"), _sorted_union("item_ids"))


def _benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """``(expected, item_ids, hash)`` for each distinct window, where ``expected`` are its words."""
    items = benchmark.select(
        col("item_id").cast("string"), _tokenize_text().alias("words")
    )
    starts = items.filter(size("words") > 0).select("*", _window_starts(window))
    return (
        starts.groupBy(_window_words(lit(window)).alias("expected"))
        .agg(collect_set("item_id").alias("item_ids"))
        .withColumn("hash", xxhash64("expected"))
    )


def _block_count(windows: DataFrame, broadcast_bytes: int) -> int:
    """Into how many blocks to hash ``windows`` so that the largest, as measured, fits the bound."""
    strings = concat("expected", "item_ids")
    row_bytes = octet_length(array_join(strings, "")) + 16 * size(strings) + 96
    blocks = 1
    while True:
        sizes = windows.groupBy(pmod("hash", lit(blocks))).agg(
            F.sum(row_bytes).alias("block"), F.max(row_bytes).alias("row")
        )
        block, row = sizes.agg(F.max("block"), F.max("row")).fillna(0).first()
        if block <= broadcast_bytes:
            return blocks
        if row > broadcast_bytes:
            raise ValueError(
                f"broadcast_bytes must hold the largest window, of {row} bytes"
            )
        blocks = math.ceil(1.1 * blocks * block / broadcast_bytes)


def _match_windows(docs: DataFrame, windows: DataFrame, shortest: int) -> DataFrame:
    """Match all documents against ``windows``, which are small enough to broadcast.

    A first probe with the ``shortest`` opening words tells which window lengths can start at a
    position, so short items do not cost a pass for every length.
    """
    openings = windows.select(
        xxhash64(F.slice("expected", 1, shortest)).alias("opening"),
        size("expected").alias("length"),
    ).distinct()
    positions = docs.select(
        document_key().alias("key"), _tokenize_text().alias("words")
    ).select("*", _window_starts(shortest))
    opening = _window_words(lit(shortest))
    candidate = _window_words(col("length"))
    verified = (
        positions.join(broadcast(openings), xxhash64(opening) == col("opening")).join(
            broadcast(windows), xxhash64(candidate) == col("hash")
        )
        # A bare equality would become a second join key, and every probe would copy its words.
        .filter(when(candidate == col("expected"), True))
    )
    hit = sequence("start", col("start") + size("expected") - 1)
    places = verified.select("key", hit.alias("hit"), "item_ids")
    return places.groupBy("key").agg(_sorted_union("hit"), _sorted_union("item_ids"))


def _tokenize_text() -> Column:
    lowered = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return array_remove(split(lowered, f"[{_SEPARATORS}]+"), "")


def _window_starts(length: int) -> Column:
    """Each position at which ``length`` words fit into ``words``, and at least the first."""
    last = greatest(size("words") - length, lit(0))
    return explode(sequence(lit(0), last)).alias("start")


def _window_words(length: Column) -> Column:
    return F.slice("words", col("start") + 1, length)


def _sorted_union(name: str) -> Column:
    """Aggregate the arrays in column ``name`` into their sorted union."""
    return sort_array(array_distinct(flatten(collect_set(name)))).alias(name)


def _positions_to_ranges(positions: Column) -> Column:
    """Sorted, distinct ``positions`` as ``(start, end)`` ranges."""

    def edges(step: int) -> Column:
        return F.filter(
            positions, lambda at, i: ~get(positions, i + step).eqNullSafe(at + step)
        )

    def span(first: Column, last: Column) -> Column:
        return struct(first.alias("start"), (last + 1).alias("end"))

    return zip_with(edges(-1), edges(1), span)
