"""String expressions for surrogate keys, display labels and pattern matching."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    left,
    lit,
    lower,
    md5,
    split,
    substr,
    transform,
    translate,
    upper,
)

# Null placeholder in surrogate keys. Keys that are already persisted depend on this value.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"

# String representation of null in context keys and message bodies.
NULL_TEXT = "None"

_WILDCARDS = {"%": ".*", "_": "."}


def surrogate_key(*columns: str) -> Column:
    """Return the MD5 hex digest of the column values, cast to strings and joined with ``-``."""
    parts = [to_string_or_default(col(column), NULL_KEY_PART) for column in columns]
    return md5(concat_ws("-", *parts))


def to_string_or_default(value: Column, default: str = NULL_TEXT) -> Column:
    """Cast ``value`` to a string, replacing null with ``default``."""
    return coalesce(value.cast("string"), lit(default))


def title_case(name: Column) -> Column:
    """Title-case an identifier: ``SLA_tier`` becomes ``Sla Tier`` and ``top10x`` ``Top10X``."""
    words = split(translate(name, "_", " "), r"(?<!\p{L})(?=\p{L})")
    capitalized = transform(
        words,
        lambda word: concat(upper(left(word, lit(1))), lower(substr(word, lit(2)))),
    )
    return array_join(capitalized, "")


def contains_pattern(text: Column, pattern: str) -> Column:
    """Check whether ``text`` contains ``pattern``, using the SQL LIKE wildcards ``%`` and ``_``.

    There is no escape character. Matching is case-insensitive for ASCII letters only, which is why
    this uses a regular expression instead of ``ilike``.
    """
    parts = (
        _WILDCARDS.get(char, rf"\x{{{ord(char):x}}}") for char in pattern.strip("%")
    )
    return text.rlike("(?is)" + "".join(parts))
