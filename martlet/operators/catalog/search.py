"""Search catalog assets and parse their string columns into typed values."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    lit,
    map_keys,
    nullif,
    sort_array,
    when,
)

from martlet.functions.json_text import json_integer, parse_json
from martlet.functions.labels import all_matching_labels
from martlet.functions.text import contains_pattern

SEARCHED_COLUMNS = ("name", "description", "schema_name", "table_name", "tags")
_FILTER_COLUMNS = ("classification", "owner", "quality_level")
_ISO_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?\z"


@dataclass(frozen=True)
class SearchQuery:
    """An optional pattern for ``SEARCHED_COLUMNS`` and optional equality filters, ANDed together."""

    query: str | None = None
    classification: str | None = None
    owner: str | None = None
    quality_level: str | None = None

    def matches(self) -> Column:
        filters = {name: getattr(self, name) for name in _FILTER_COLUMNS}
        conditions = [
            col(name) == value for name, value in filters.items() if value is not None
        ]
        if self.query:
            text_matches = (
                contains_pattern(col(name), self.query) for name in SEARCHED_COLUMNS
            )
            conditions.append(reduce(or_, text_matches))
        return reduce(and_, conditions, lit(True))


def search_assets(
    assets: DataFrame, searches: Mapping[int | str, SearchQuery]
) -> DataFrame:
    """Return one row per ``search_id`` and matching asset, evaluating all searches in one scan."""
    search_ids = all_matching_labels(
        {search_id: search.matches() for search_id, search in searches.items()}
    )
    return assets.select(explode(search_ids).alias("search_id"), "*")


def get_assets(assets: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the assets in the single-column DataFrame ``ids``, with timestamps and JSON parsed.

    Timestamps and scalars that cannot be parsed are null. Arrays are empty if the stored value is
    missing, and null if it is malformed.
    """
    specs = parse_json(
        _default_if_empty("column_specs", "[]"), "array<struct<name:string>>"
    )
    glossary = parse_json(
        _default_if_empty("business_glossary", "{}"), "map<string,string>"
    )
    lineage = parse_json(
        _default_if_empty("lineage", "{}"), "struct<sources:array<string>>"
    )
    return assets.join(ids.toDF("id").distinct(), "id", "left_semi").select(
        "id",
        "name",
        *(
            _parse_timestamp(name)
            for name in ("created_at", "updated_at", "last_accessed")
        ),
        specs["name"].alias("column_names"),
        parse_json(_default_if_empty("tags", "[]"), "array<string>").alias("tags"),
        sort_array(array_distinct(map_keys(glossary))).alias("glossary_terms"),
        when(lineage.isNotNull(), coalesce(lineage["sources"], array())).alias(
            "sources"
        ),
        json_integer(col("usage_statistics"), "queries_per_day").alias(
            "queries_per_day"
        ),
        _json_string_field("compliance_info", "retention_period"),
        _json_string_field("metadata", "version"),
    )


def _default_if_empty(column: str, default: str) -> Column:
    return coalesce(nullif(column, lit("")), lit(default))


def _parse_timestamp(column: str) -> Column:
    text = col(column)
    return when(
        text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz")
    ).alias(column)


def _json_string_field(column: str, key: str) -> Column:
    return parse_json(col(column), f"struct<{key}:string>")[key].alias(key)
