"""Shared aggregations for reports with a ``(section, item, value)`` schema."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    named_struct,
    when,
    zeroifnull,
)

from martlet.functions.text import to_string_or_default


def aggregate_report_items(
    df: DataFrame, sections: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Return one ``(section, item, value)`` row per named aggregate, in a single pass over ``df``."""
    items = [
        named_struct(*map(lit, ("section", section, "item", item, "value")), value)
        for section, aggregates in sections.items()
        for item, value in aggregates.items()
    ]
    return df.agg(array(*items).alias("items")).select(inline("items"))


def count_by_value(df: DataFrame, section: str, column: str) -> DataFrame:
    """Return the value counts of ``column`` as report rows, labelling nulls as 'null'."""
    counts = df.groupBy(to_string_or_default(col(column), "null").alias("item")).count()
    value = col("count").cast("double")
    return counts.select(lit(section).alias("section"), "item", value.alias("value"))


def section_total(section: str) -> Column:
    """Return an aggregate that sums the report values in ``section``, or 0 if there are none."""
    return zeroifnull(F.sum(when(col("section") == section, col("value"))))
