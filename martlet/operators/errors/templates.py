"""Unsupervised template mining to cluster similar error messages.

Numbers are masked first, then three rules are applied repeatedly until no more templates merge:

1. A message that has another as its prefix is merged into it, with a variable-length tail.
2. When several messages differ in exactly one token, that token becomes a wildcard.
3. A message that matches a template with wildcards is merged into it.

Messages are grouped and joined on token hashes, which avoids pairwise comparisons.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_join,
    bit_xor,
    bool_or,
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    lit,
    lower,
    max_by,
    md5,
    posexplode,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from martlet.operators.keyed import lookup_join
from martlet.sources.scratch import RollingCheckpoint

NUMBER_TOKEN = "<n>"
WILDCARD_TOKEN = "<*>"
TAIL_TOKEN = "<...>"

# Minimum literal words in a prefix. Shorter ones, such as "failed to", match too many unrelated messages.
_PREFIX_WORDS = 3


def mine_message_templates(records: DataFrame, min_variants: int = 4) -> DataFrame:
    """Return one row per message template, counting each record in exactly one template.

    A token becomes a wildcard when it has at least ``min_variants`` distinct values, provided the
    template keeps at least as many literal words as wildcards. ``variants`` counts a template's
    distinct messages, ignoring differences in numbers, case and whitespace.
    """
    masked = regexp_replace(lower(coalesce("message", lit(""))), r"\d+", NUMBER_TOKEN)
    punctuation_split = regexp_replace(masked, r"([:;,])(?=\s|$)", " $1")
    template = trim(regexp_replace(punctuation_split, r"\s+", " "))
    templates = records.groupBy(template.alias("template")).agg(
        F.count("*").alias("occurrences"),
        lit(1).cast("long").alias("variants"),
        F.min("ts").alias("first_occurrence"),
        F.max("ts").alias("last_occurrence"),
        F.min("event_id").alias("example_event_id"),
        lit(False).alias("has_tail"),
    )
    checkpoint = RollingCheckpoint(records.sparkSession)
    previous_count = None
    templates, count = checkpoint.save_and_count(templates)
    while count != previous_count:
        generalized = checkpoint.save(
            _introduce_wildcards(
                checkpoint.save(_merge_by_prefix(templates)), min_variants
            )
        )
        previous_count = count
        templates, count = checkpoint.save_and_count(
            _merge_into_general_templates(generalized)
        )

    punctuation_restored = regexp_replace("template", " ([:;,])(?= |$)", "$1")
    display_template = concat_ws(
        " ", punctuation_restored, when(col("has_tail"), TAIL_TOKEN)
    )
    formatted = templates.withColumn("template", display_template).drop("has_tail")
    return formatted.select(md5("template").alias("template_id"), "*")


def _tokenize_templates(templates: DataFrame) -> DataFrame:
    """Add ``id``, the tokens (``words``), their positional ``hashes`` and the XOR of those (``whole``)."""
    words = split("template", " ")
    hashes = transform(words, lambda word, position: xxhash64(position, word))
    template_hash = aggregate(
        "hashes", lit(0).cast("long"), lambda acc, x: acc.bitwiseXOR(x)
    )
    columns = {"id": md5("template"), "words": words, "hashes": hashes}
    return templates.withColumns(columns).withColumn("whole", template_hash)


def _literal_word_count() -> Column:
    return size(
        F.filter("words", lambda word: ~word.isin(WILDCARD_TOKEN, NUMBER_TOKEN, *":;,"))
    )


def _merge_by_prefix(templates: DataFrame) -> DataFrame:
    """Truncate each template to the shortest eligible template that is a prefix of it."""
    tokenized = _tokenize_templates(templates)
    prefix_window = Window.partitionBy("id").orderBy("position")
    prefix_hashes = tokenized.select(
        "id", posexplode("hashes").alias("position", "hash")
    ).select("id", "position", bit_xor("hash").over(prefix_window).alias("whole"))
    eligible_prefixes = tokenized.filter(_literal_word_count() >= _PREFIX_WORDS).select(
        "whole"
    )
    prefix_ends = (
        lookup_join(prefix_hashes, eligible_prefixes, "whole", "left_semi")
        .groupBy("id")
        .min("position")
    )
    length = coalesce(col("last") + 1, size("words"))
    return _regroup_templates(
        tokenized.join(prefix_ends.toDF("id", "last"), "id", "left"),
        F.slice("words", 1, length),
    )


def _introduce_wildcards(templates: DataFrame, min_variants: int) -> DataFrame:
    """Replace each template's highest-cardinality token with a wildcard."""
    tokenized = _tokenize_templates(templates)
    # XOR is its own inverse, so this removes one token from the hash of the full message.
    leave_one_out_hash = col("whole").bitwiseXOR(col("hash"))
    candidates = (
        tokenized.filter(_literal_word_count() >= size(_wildcard_positions()) + 2)
        .select("id", "whole", posexplode("hashes").alias("position", "hash"))
        .select("id", "position", leave_one_out_hash.alias("others"))
    )
    variable_positions = (
        candidates.groupBy("others", "position")
        .count()
        .filter(col("count") >= min_variants)
    )
    best_positions = (
        lookup_join(candidates, variable_positions, ["others", "position"], "inner")
        .groupBy("id")
        .agg(array(max_by("position", struct("count", "position"))).alias("slots"))
    )
    return _regroup_templates(
        tokenized.join(best_positions, "id", "left"), _apply_wildcards(col("words"))
    )


def _merge_into_general_templates(templates: DataFrame) -> DataFrame:
    """Merge each template into the most general template that matches it or its prefix.

    A wildcard layout is only tried if its first non-wildcard token appears in the template at the
    same position.
    """
    tokenized = _tokenize_templates(templates)
    non_wildcard_hashes = F.filter(
        "hashes", lambda _, position: get("words", position) != WILDCARD_TOKEN
    )
    layouts = tokenized.filter(array_contains("words", WILDCARD_TOKEN)).select(
        non_wildcard_hashes[0].alias("hash"),
        size("words").alias("length"),
        _wildcard_positions().alias("slots"),
        (_literal_word_count() >= _PREFIX_WORDS).alias("is_stem"),
    )
    candidate_layouts = tokenized.select("id", explode("hashes").alias("hash")).join(
        layouts.distinct(), "hash"
    )
    generalized_words = _apply_wildcards(F.slice("words", 1, col("length")))
    candidates = (
        candidate_layouts.join(tokenized.select("id", "words"), "id")
        .filter("size(words) = length OR (size(words) > length AND is_stem)")
        .withColumns(
            {
                "general": generalized_words,
                "general_id": md5(array_join(generalized_words, " ")),
            }
        )
    )
    generality = struct(size("slots"), -col("length"), "general_id")
    best_matches = (
        lookup_join(
            candidates,
            tokenized.selectExpr("id AS general_id"),
            "general_id",
            "left_semi",
        )
        .groupBy("id")
        .agg(max_by("general", generality).alias("general"))
    )
    return _regroup_templates(
        tokenized.join(best_matches, "id", "left"), coalesce("general", "words")
    )


def _wildcard_positions() -> Column:
    """Return the positions of the wildcards in ``words``."""
    return array_compact(
        transform(
            "words", lambda word, position: when(word == WILDCARD_TOKEN, position)
        )
    )


def _apply_wildcards(words: Column) -> Column:
    return transform(
        words,
        lambda word, position: when(
            array_contains("slots", position), WILDCARD_TOKEN
        ).otherwise(word),
    )


def _regroup_templates(templates: DataFrame, new_words: Column) -> DataFrame:
    """Re-aggregate templates by ``new_words``, setting ``has_tail`` on any that were truncated."""
    has_tail = col("has_tail") | (size(new_words) < size("words"))
    return templates.groupBy(array_join(new_words, " ").alias("template")).agg(
        F.sum("occurrences").alias("occurrences"),
        F.sum("variants").alias("variants"),
        F.min("first_occurrence").alias("first_occurrence"),
        F.max("last_occurrence").alias("last_occurrence"),
        F.min("example_event_id").alias("example_event_id"),
        bool_or(has_tail).alias("has_tail"),
    )
