"""Declarative data quality rules. A rule passes with no violations; nulls fail only ``NotNull``."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import KW_ONLY, dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
)

SEVERITIES = ("error", "warn")


@dataclass(frozen=True, eq=False)
class Rule(ABC):
    """Base class for single-column rules. Violations with severity ``warn`` do not fail a run."""

    column: str
    _: KW_ONLY
    name: str = "rule"
    severity: str = "error"

    def __post_init__(self) -> None:
        if self.severity not in SEVERITIES:
            raise ValueError(
                f"severity must be one of {SEVERITIES}, not {self.severity!r}"
            )

    @abstractmethod
    def violations(self, df: DataFrame) -> DataFrame:
        """Return the violations of this rule in ``df``."""


class RowRule(Rule):
    """A rule evaluated independently on each row. Its violations are the failing rows."""

    @abstractmethod
    def broken(self) -> Column:
        """Return a predicate that is true for rows that violate the rule."""

    def violations(self, df: DataFrame) -> DataFrame:
        return df.filter(self.broken())


class ValueRule(Rule):
    """A rule on a column's distinct values. Its violations are ``(bad_value, row_count)`` rows.

    Rows are aggregated by value first, so frequent values do not cause skew.
    """

    def failures(self) -> Column:
        """Return the number of failures that each violation row represents."""
        return lit(1)


@dataclass(frozen=True, eq=False, kw_only=True)
class ColumnExists(RowRule):
    """Check that the column exists in the table."""

    name: str = "column_exists"

    def broken(self) -> Column:
        return lit(False)


@dataclass(frozen=True, eq=False, kw_only=True)
class NotNull(RowRule):
    """Check that the column contains no nulls."""

    name: str = "not_null"

    def broken(self) -> Column:
        return isnull(self.column)


@dataclass(frozen=True, eq=False)
class AcceptedRange(RowRule):
    """Check that values are within inclusive bounds. Either bound may be omitted."""

    minimum: Any = None
    maximum: Any = None
    _: KW_ONLY
    name: str = "accepted_range"

    def broken(self) -> Column:
        value = col(self.column)
        return (value < lit(self.minimum)) | (value > lit(self.maximum))


@dataclass(frozen=True, eq=False)
class Satisfies(RowRule):
    """Check that a custom SQL condition is true or null for every row."""

    condition: str
    _: KW_ONLY
    name: str = "satisfies"

    def broken(self) -> Column:
        return ~expr(self.condition)


@dataclass(frozen=True, eq=False, kw_only=True)
class Unique(ValueRule):
    """Check that the column contains no duplicate values."""

    name: str = "unique"

    def violations(self, df: DataFrame) -> DataFrame:
        return _value_counts(df.select(self.column)).filter(col("row_count") > 1)


@dataclass(frozen=True, eq=False)
class AcceptedValues(ValueRule):
    """Check that values appear in a list, or in a single-column DataFrame of any size."""

    values: Sequence | DataFrame
    _: KW_ONLY
    name: str = "accepted_values"

    def violations(self, df: DataFrame) -> DataFrame:
        column_df = df.select(self.column)
        if isinstance(self.values, DataFrame):
            return _count_unmatched_values(column_df, self.values)
        return _value_counts(column_df).filter(
            ~col("bad_value").isin(list(self.values))
        )


@dataclass(frozen=True, eq=False)
class Relationship(ValueRule):
    """Check referential integrity against ``field`` in ``parent``. Each orphan row is a failure."""

    parent: DataFrame
    field: str
    _: KW_ONLY
    name: str = "relationship"

    def violations(self, df: DataFrame) -> DataFrame:
        return _count_unmatched_values(
            df.select(self.column), self.parent.select(self.field)
        )

    def failures(self) -> Column:
        return col("row_count")


def _value_counts(column_df: DataFrame) -> DataFrame:
    """Count rows per non-null value. Rules that count the same column share this shuffle."""
    non_null_df = column_df.toDF("bad_value").filter(isnotnull("bad_value"))
    return non_null_df.groupBy("bad_value").agg(count("*").alias("row_count"))


def _count_unmatched_values(column_df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Count rows per non-null value of ``column_df`` that is missing from ``reference_df``.

    Aggregating the union stores each value once, whereas a join would aggregate and sort each side.
    """
    source_df = column_df.toDF("bad_value").withColumn("is_known", lit(False))
    union_df = source_df.union(reference_df.select("*", lit(True))).filter(
        isnotnull("bad_value")
    )
    counts_df = union_df.groupBy("bad_value").agg(
        count_if(~col("is_known")).alias("row_count"),
        bool_or("is_known").alias("is_known"),
    )
    return counts_df.filter("NOT is_known").drop("is_known")
