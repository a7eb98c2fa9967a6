"""Group near-duplicate documents by SimHash fingerprints (Charikar, 2002).

Texts are read once. Fingerprints are deduplicated before the similarity search, so a large group of
exact duplicates costs no more than one document. Edges and connected components are kept in tables,
and the joins that map each group's representative back to its members are salted to handle skew.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, min_by, to_json, xxhash64

from martlet.llm.batches import map_texts
from martlet.llm.corpus import document_key, joined, unpack_doc
from martlet.llm.hamming_join import BITS, TASK_ROWS, hamming_links
from martlet.operators.keyed import with_salt, salted_lookup_join, salt_bitmask
from martlet.operators.lineage.components import component_stars
from martlet.sources.scratch import checkpoint_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 50_000


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a long) and ``component_id`` for each row of ``docs``.

    Fingerprints within Hamming distance ``max_distance`` are connected. ``component_id`` is the
    smallest id in the connected component, and is null only if all of its ids are null. Null and
    blank texts have fingerprint 0 and are matched like any other. Duplicate input rows each produce
    an output row. Other columns are ignored.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    representatives = _component_representatives(fingerprints, max_distance, task_rows)
    grouped = salted_lookup_join(fingerprints, representatives, ["fingerprint"])
    return grouped.select(
        "key.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Keep one row, with all its columns, from each ``simhash_groups`` component.

    The row with the smallest id is kept (nulls last), with ties broken by hash.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    representatives = _component_representatives(fingerprints, max_distance, task_rows)
    key_counts = fingerprints.groupBy("key", "fingerprint", "salt").agg(
        count("*").alias("rows")
    )
    grouped = salted_lookup_join(key_counts, representatives, ["fingerprint"])
    duplicate_keys = checkpoint_table(
        grouped.filter("key != first OR rows > 1").selectExpr(
            "key", "key = first AS once"
        )
    )
    unique_docs = joined(docs, duplicate_keys, "left_anti")
    if duplicate_keys.filter("once").isEmpty():
        return unpack_doc(unique_docs)
    ties = joined(docs, duplicate_keys.filter("once"), "left_semi")
    deduped = ties.groupBy("key").agg(
        min_by("doc", xxhash64(to_json("doc"))).alias("doc")
    )
    return unpack_doc(unique_docs.union(deduped))


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed SimHash of UTF-8 ``text``, a bitwise majority vote of XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Every occurrence of a shingle
    counts, and a tied bit is 0. A text shorter than ``shingle_words`` forms a single shingle.
    """
    words = text.lower().split()
    shifted = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED)
    )
    bit_votes = np.zeros(BITS, np.int64)
    while (batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)).size:
        ones = (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        bit_votes += 2 * ones.astype(np.int64) - batch.size
    return int(np.packbits(bit_votes > 0).view(np.int64)[0])


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle holds at least one word")

    def hash_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [fingerprint(text, shingle_words) for text in encoded], pa.int64()
        )

    columns = document_key().alias("key"), map_texts(hash_batch, "long").alias(
        "fingerprint"
    )
    return with_salt(checkpoint_table(docs.select(*columns)), "key")


def _component_representatives(
    hashes: DataFrame, max_distance: int, task_rows: int
) -> DataFrame:
    """Return ``(fingerprint, salts, first)``; ``first`` is the component's minimum document key."""
    distinct = checkpoint_table(
        hashes.groupBy("fingerprint").agg(F.min("key").alias("first"), salt_bitmask())
    )
    edges = checkpoint_table(
        hamming_links(distinct.select("fingerprint"), max_distance, task_rows)
    )
    components = component_stars(edges).toDF("fingerprint", "component")
    roots = components.select(
        col("component").alias("fingerprint"), "component"
    ).distinct()
    connected = components.union(roots).join(distinct.drop("salts"), "fingerprint")
    members = with_salt(checkpoint_table(connected), "fingerprint")
    min_keys = members.groupBy("component").agg(
        F.min("first").alias("leader"), salt_bitmask()
    )
    mapping = salted_lookup_join(members, min_keys, ["component"]).select(
        "fingerprint", "leader"
    )
    return distinct.join(mapping, "fingerprint", "left").select(
        "fingerprint", "salts", coalesce("leader", "first").alias("first")
    )
