"""Remove passages that the corpus has already shown, by overlapping windows of lines.

Only built-in functions are used. Window hashes are shuffled to find the repeats, and the texts
once, to meet their verdicts. A window that many documents share is reduced before the first
shuffle and salted in the join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    inline,
    isnull,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from martlet.llm.corpus import (
    WORD_PATTERN,
    document_key,
    joined,
    bind_once,
    unpack_doc,
    refresh_n_chars,
    remove_positions,
)
from martlet.operators.keyed import with_salt, salted_lookup_join, salt_bitmask
from martlet.sources.scratch import checkpoint_table

_WHITE_SPACE = " \t\x0b\x0c\r"


def dedup_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Cut every line that lies in a later occurrence of ``window`` consecutive lines.

    Lines end at ``\\n`` and are compared without the white space around them. Blank lines do not
    count towards a window, and go with one that encloses them. The first occurrence is that with
    the smallest ``doc_id`` (null last) and then position; repeats within a document count too.

    Every row is returned, with ``text`` cut, any ``n_chars`` updated, and ``n_lines`` (before the
    cut) and ``n_removed_lines`` added or replaced. A text with fewer lines than a window, a null
    one included, stays as it is. Rows equal in id and text are one document and fare alike.
    """
    rows = _with_removed_lines(docs, window)
    result = unpack_doc(
        rows,
        text=_remaining_text(),
        n_lines=coalesce(array_size(_split_lines(col("doc.text"))), lit(0)).cast(
            "long"
        ),
        n_removed_lines=coalesce(array_size("removed"), lit(0)).cast("long"),
    )
    return refresh_n_chars(result)


def drop_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Like ``dedup_lines``, but add no columns and drop the documents that lose all their words."""
    rows = _with_removed_lines(docs, window).withColumn("remaining", _remaining_text())
    survivors = rows.filter(isnull("removed") | col("remaining").rlike(WORD_PATTERN))
    return refresh_n_chars(unpack_doc(survivors, text=col("remaining")))


def _with_removed_lines(docs: DataFrame, window: int) -> DataFrame:
    """``(key, doc, removed)``, where ``removed`` lists line numbers from 0, or is null."""
    if window < 1:
        raise ValueError("a window holds at least one line")
    # Selected beside the windows, the key would be computed anew for each of them.
    keyed = docs.select(document_key().alias("key"), "text")
    hashed = checkpoint_table(
        keyed.select("key", inline(_hash_line_windows(col("text"), window)))
    )
    windows = with_salt(hashed, "key", "first_line")
    place = struct("key", "first_line")
    repeated = (
        windows.groupBy("hash", "check")
        .agg(
            F.min(place).alias("original"),
            count("*").alias("occurrences"),
            salt_bitmask(),
        )
        .filter("occurrences > 1")
        .drop("occurrences")
    )
    occurrences = salted_lookup_join(
        windows, repeated.hint("merge"), ["hash", "check"], "inner"
    )
    later = occurrences.filter(place != col("original"))
    covered = later.select(
        "key", explode(sequence("first_line", "last_line")).alias("line")
    )
    removals = covered.groupBy("key").agg(collect_set("line").alias("removed"))
    return joined(docs, removals, "left")


def _split_lines(text: Column) -> Column:
    return split(text, "\n")


def _hash_line_windows(text: Column, width: int) -> Column:
    """``(hash, check, first_line, last_line)`` per window; 64 bits alone would collide at scale."""

    def hashed(line: Column, number: Column) -> Column:
        content = xxhash64(btrim(line, lit(_WHITE_SPACE)))
        return struct(number.alias("number"), content.alias("hash"))

    def window_at(lines: Column, start: Column) -> Column:
        own = [get(lines, start + offset) for offset in range(width)]
        hashes = [line["hash"] for line in own]
        return struct(
            xxhash64(*hashes).alias("hash"),
            F.hash(*hashes).alias("check"),
            own[0]["number"].alias("first_line"),
            own[-1]["number"].alias("last_line"),
        )

    def windows(lines: Column) -> Column:
        starts = when(size(lines) >= width, sequence(lit(0), size(lines) - width))
        return transform(starts, lambda start: window_at(lines, start))

    blank = xxhash64(lit(""))
    worded = F.filter(
        transform(_split_lines(text), hashed), lambda line: line["hash"] != blank
    )
    return bind_once(worded, windows)


def _remaining_text() -> Column:
    text = col("doc.text")
    removed = col("removed")
    cut = array_join(remove_positions(_split_lines(text), removed), "\n")
    return when(removed.isNull(), text).otherwise(cut)
