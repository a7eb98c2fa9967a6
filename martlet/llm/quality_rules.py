"""Reject documents that fail a fixed rule, or whose statistics are outliers in their peer group.

A document's peers share its language and source. Their style baseline is a robust estimate of mean
and covariance, which tolerates low-quality documents as long as they are under half of the group.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    greatest,
    lit,
    max_by,
    posexplode,
    sqrt,
    to_json,
    when,
    xxhash64,
)

from martlet.llm.corpus import document_key, joined, unpack_doc
from martlet.llm.robust_covariance import (
    chi_square_quantile,
    fit_mcd,
    squared_mahalanobis_distance,
)
from martlet.llm.text_statistics import COUNT_COLUMNS, style_features, text_counts
from martlet.operators.keyed import lookup_join
from martlet.sources.scratch import checkpoint_table

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
CONFIDENCE = 0.999
MIN_PEERS = 50

# Minimum standard deviation for each style feature. Most texts have no digits, symbols or repeated
# lines at all; without these floors a single occurrence would make a text an outlier.
MIN_SPREAD = {
    "word_length": 0.05,
    "short_words": 0.05,
    "repeat_words": 0.10,
    "dup_lines": 0.10,
    "symbols": 0.04,
    "capitals": 0.06,
    "digits": 0.10,
    "stops": 0.04,
    "exclamations": 0.05,
}
# One repeated line or phrase is a large fraction of a short text, so repetition features have a
# higher floor up to these lengths. Beyond them it decays as 1 / sqrt(length), like sampling error,
# down to MIN_SPREAD.
SHORT_TEXT_THRESHOLDS = {"repeat_words": ("n_words", 100), "dup_lines": ("n_lines", 4)}
SHORT_TEXT_SPREAD = 0.25


def assess_quality(
    docs: DataFrame, confidence: float = CONFIDENCE, min_peers: int = MIN_PEERS
) -> DataFrame:
    """Return ``doc_id``, text counts and ``base_failed, peers, distance, kept`` for each row.

    A text fails the base rules if it has fewer than ``MIN_WORDS`` words (including null and empty
    texts), or if more than ``MAX_REPEAT_PERCENT`` of its words are repeats. Its ``peers`` and
    ``distance`` are then null. Any other text is kept if its Mahalanobis distance lies within the
    ``confidence`` ellipsoid. Longer texts are allowed a smaller fraction of repeated lines and words.

    If a language and source have fewer than ``min_peers`` distinct documents, the peer group falls
    back to the whole language, and then to the whole corpus. A null language or source is treated
    as a regular value. Duplicate rows get the same result and count once. Other columns are ignored.
    """
    results = _evaluate_rules(docs, confidence, min_peers)
    return results.select(
        "key.doc_id", *COUNT_COLUMNS, "base_failed", "peers", "distance", "kept"
    )


def drop_low_quality(
    docs: DataFrame, confidence: float = CONFIDENCE, min_peers: int = MIN_PEERS
) -> DataFrame:
    """Return the rows of ``docs`` that ``assess_quality`` keeps, with all their columns."""
    rejected = (
        _evaluate_rules(docs, confidence, min_peers).filter("NOT kept").select("key")
    )
    return unpack_doc(joined(docs, rejected, "left_anti", "lang", "source"))


def _evaluate_rules(docs: DataFrame, confidence: float, min_peers: int) -> DataFrame:
    with_counts = docs.select(
        document_key("lang", "source").alias("key"),
        array(col("lang").cast("string"), col("source").cast("string")).alias("origin"),
        text_counts().alias("counts"),
    )
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    vector = array(
        *(value / MIN_SPREAD[name] for name, value in style_features().items())
    )
    with_features = checkpoint_table(
        with_counts.select("key", "origin", "counts.*")
    ).withColumns(
        {"base_failed": (col("n_words") < MIN_WORDS) | too_repetitive, "vector": vector}
    )
    baselines = _fit_style_baselines(
        with_features.filter("NOT base_failed").select("origin", "vector"), min_peers
    )

    base_passed = ~col("base_failed")
    squared_distance = squared_mahalanobis_distance(
        col("vector"), col("center"), col("whitening"), _spread_floors()
    )
    scored = lookup_join(with_features, baselines, "origin").withColumns(
        {
            "peers": when(base_passed, col("group")),
            "distance": when(base_passed, sqrt(squared_distance)),
        }
    )
    max_distance = chi_square_quantile(confidence, len(MIN_SPREAD)) ** 0.5
    return scored.withColumn("kept", base_passed & (col("distance") <= max_distance))


def _spread_floors() -> dict[int, Column]:
    """Map feature index to its length-dependent spread floor, in units of ``MIN_SPREAD``."""

    def compute_floor(name: str, length_col: str, threshold: int) -> Column:
        spread = SHORT_TEXT_SPREAD * sqrt(
            threshold / greatest(length_col, lit(threshold))
        )
        return greatest(spread / MIN_SPREAD[name], lit(1.0))

    feature_names = list(style_features())
    return {
        feature_names.index(name): compute_floor(name, *length_spec)
        for name, length_spec in SHORT_TEXT_THRESHOLDS.items()
    }


def _fit_style_baselines(vectors: DataFrame, min_peers: int) -> DataFrame:
    """Return the baseline ``(origin, group, center, whitening)`` for each language and source."""
    memberships = vectors.select(
        "*", posexplode(_peer_group_keys(col("origin"))).alias("level", "group")
    )
    group_sizes = memberships.groupBy("group").agg(
        count_distinct(xxhash64("vector")).alias("peers")
    )
    selected_groups = checkpoint_table(
        lookup_join(
            memberships.select("origin", "level", "group").distinct(),
            group_sizes,
            "group",
        )
        .filter((col("peers") >= min_peers) | (col("level") == 0))
        .groupBy("origin")
        .agg(max_by("group", "level").alias("group"))
    )
    training_vectors = memberships.join(
        selected_groups.select("group"), "group", "left_semi"
    )
    estimates = fit_mcd(training_vectors, len(MIN_SPREAD))
    return checkpoint_table(
        lookup_join(selected_groups, estimates.drop("log_det"), "group")
    )


def _peer_group_keys(origin: Column) -> Column:
    """Return the corpus, language and language-and-source group keys, each as a JSON list."""
    return array(*(to_json(F.slice(origin, 1, level)) for level in range(3)))
