"""Column expressions and DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    crc32,
    get,
    isnull,
    length,
    lit,
    regexp_count,
    struct,
    transform,
    xxhash64,
)

from martlet.operators.keyed import lookup_join

# A word is any run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<source_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def word_count(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Count the matches of ``pattern`` in ``text``; 0 if ``text`` is null."""
    return coalesce(regexp_count(text, lit(pattern)), lit(0)).cast("long")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold``, by CRC-32 of its string form; false if null."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(fold)


def document_key(*extra_cols: str) -> Column:
    """Build a composite key from ``doc_id`` and a hash of the text and ``extra_cols``.

    The key is never null and sorts by id, nulls last. Rows with the same id but different content
    get different keys; duplicate rows get the same key.
    """
    col_hashes = [xxhash64(name) for name in ("text", *extra_cols)]
    return struct(
        isnull("doc_id").alias("anonymous"),
        "doc_id",
        xxhash64(*col_hashes).alias("content"),
    )


def joined(
    docs: DataFrame, results: DataFrame, how: str, *extra_cols: str
) -> DataFrame:
    """Join ``docs`` to per-document ``results`` whose ``key`` is ``document_key(*extra_cols)``.

    Each document is packed into a ``doc`` struct to avoid column name collisions. ``results`` grows
    with the corpus, so it is never broadcast. It is much smaller than the texts, though, so a
    shuffle hash join uses it as the build side and avoids sorting the texts.
    """
    keyed_docs = docs.select(
        document_key(*extra_cols).alias("key"), struct("*").alias("doc")
    )
    return lookup_join(keyed_docs, results.hint("shuffle_hash"), "key", how)


def unpack_doc(df: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the ``doc`` struct into top-level columns, adding or replacing ``columns``."""
    field_names = df.schema["doc"].dataType.names
    doc_cols = {
        n.lower() if n.lower() in columns else n: col("doc")[n] for n in field_names
    }
    return df.select(
        *(value.alias(name) for name, value in (doc_cols | columns).items())
    )


def refresh_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the current text, if ``docs`` has that column."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", length("text").cast("long"))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it inside a loop."""
    return transform(F.array(value), lambda x: func(x))[0]


def remove_positions(items: Column, positions: Column) -> Column:
    """Remove the elements at the zero-based ``positions`` from array ``items``, in linear time."""

    def select_remaining(array: Column) -> Column:
        keep_indices = array_except(transform(array, lambda _, index: index), positions)
        return transform(keep_indices, lambda index: get(array, index))

    return bind_once(items, select_remaining)
