"""Run data quality suites: test results, suite statistics, sampled tests and row-level flags."""

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_and,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    shiftrightunsigned,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from martlet.functions.labels import first_matching_label
from martlet.functions.numbers import percent_of
from martlet.operators.keyed import lookup_join, union_all
from martlet.operators.quality.rules import (
    AcceptedRange,
    NotNull,
    RowRule,
    Rule,
    ValueRule,
)

Suite = tuple[DataFrame, Sequence[Rule]]

_LABEL_COLUMNS = ("table_name", "position", "test", "column_name", "severity")
_COUNT_COLUMNS = (
    "element_count",
    "missing_count",
    "tested_rows",
    "failing_rows",
    "failures",
)
_HASH_RANGE = 2**63


def run_suites(suites: Mapping[str, Suite]) -> DataFrame:
    """Return one row per table and rule, with its counts and a ``status`` of pass, warn or fail.

    A table's row rules share one scan; each value rule adds a scan of its own column. A rule on a
    missing column does not pass and has null counts; the remaining rules still run.
    """
    metric_dfs = [
        df
        for name, suite in suites.items()
        for df in _compute_rule_metrics(name, *suite)
    ]
    totals = (
        union_all(metric_dfs)
        .groupBy(*_LABEL_COLUMNS)
        .agg(*(F.sum(c).alias(c) for c in _COUNT_COLUMNS))
    )
    status = first_matching_label(
        {"pass": col("failures") == 0, "warn": col("severity") == "warn"}, "fail"
    )
    return totals.withColumn("status", status).drop("position")


def run_tests(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the results of ``run_suites`` for a single table."""
    return run_suites({"table": (df, rules)}).drop("table_name")


def _compute_rule_metrics(
    table_name: str, df: DataFrame, rules: Sequence[Rule]
) -> Iterator[DataFrame]:
    """Yield partial aggregates that sum to each rule's result.

    Each DataFrame has ``_LABEL_COLUMNS`` and some or all of ``_COUNT_COLUMNS``.
    """
    if not rules:
        raise ValueError(f"the suite of {table_name} has no rules")
    total_count, summaries = count("*"), []
    for position, rule in enumerate(rules):
        labels = _literal_columns(
            _LABEL_COLUMNS, table_name, position, rule.name, rule.column, rule.severity
        )
        non_null_count = failing_count = lit(None).cast("long")
        if rule.column in df.columns:
            non_null_count = count(rule.column)
            failing_count = (
                count_if(rule.broken()) if isinstance(rule, RowRule) else lit(0)
            )
            if isinstance(rule, ValueRule):
                # Aggregate each rule separately, or a single task would hold the values of all rules.
                sums = (F.sum("row_count"), F.sum(rule.failures()))
                counts = _literal_columns(("failing_rows", "failures"), *sums)
                yield rule.violations(df).agg(*labels, *counts)
        tested_count = total_count if isinstance(rule, NotNull) else non_null_count
        counts = _literal_columns(
            _COUNT_COLUMNS,
            total_count,
            total_count - non_null_count,
            tested_count,
            failing_count,
            failing_count,
        )
        summaries.append(struct(*labels, *counts))
    yield df.agg(array(*summaries).alias("rules")).select(inline("rules"))


def _literal_columns(names: Sequence[str], *values: Column | str | int) -> list[Column]:
    return [lit(value).alias(name) for name, value in zip(names, values, strict=True)]


def find_suite_violations(suites: Mapping[str, Suite]) -> DataFrame:
    """Return all rule violations as JSON. Filtering on ``test`` prunes the other rules' scans."""
    return union_all(
        rule.violations(df).select(
            *_literal_columns(
                ("table_name", "test", "column_name"), name, rule.name, rule.column
            ),
            to_json(struct("*")).alias("violation"),
        )
        for name, (df, rules) in suites.items()
        for rule in rules
        if rule.column in df.columns
    )


def evaluate_expectations(suites: Mapping[str, Suite]) -> DataFrame:
    """Return statistics per rule and a success flag per table.

    Every row that has a duplicated value counts as unexpected.
    """
    success = col("status") == "pass"
    return run_suites(suites).select(
        "table_name",
        col("test").alias("rule"),
        "column_name",
        "element_count",
        "missing_count",
        col("failing_rows").alias("unexpected_count"),
        percent_of(col("failing_rows"), col("tested_rows")).alias("unexpected_percent"),
        success.alias("success"),
        bool_and(success).over(Window.partitionBy("table_name")).alias("suite_success"),
    )


def with_broken_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``broken_rules``: the ``(column_name, test, bad_value)`` of each rule a row violates."""
    flagged_df, reasons = df, []
    for position, rule in enumerate(rules):
        if isinstance(rule, RowRule):
            is_violation = rule.broken()
        else:
            flag_column = f"_broken_{position}"
            flagged_df = lookup_join(
                flagged_df,
                rule.violations(df).toDF(rule.column, flag_column),
                rule.column,
            )
            is_violation = isnotnull(flag_column)
        is_numeric = isinstance(df.schema[rule.column].dataType, NumericType)
        bad_value = (
            col(rule.column)
            if is_numeric and isinstance(rule, AcceptedRange)
            else lit(None)
        )
        reason = struct(
            lit(rule.column).alias("column_name"),
            lit(rule.name).alias("test"),
            bad_value.cast("double").alias("bad_value"),
        )
        reasons.append(when(is_violation, reason))
    return flagged_df.select(
        *df.columns, array_compact(array(*reasons)).alias("broken_rules")
    )


def run_sampled_tests(
    df: DataFrame, rules: Sequence[RowRule], key: str, sample_size: int, seed: int = 0
) -> DataFrame:
    """Estimate each rule's failure rate from ``sample_size`` rows sampled without replacement.

    The sample consists of the rows whose unique ``key`` has the smallest hashes, so it is
    deterministic regardless of how the input is partitioned or ordered.
    """
    if sample_size < 1:
        raise ValueError("a sample holds at least one row")
    total_count = df.count()
    key_hash = shiftrightunsigned(xxhash64(lit(seed), key), 1)
    # Pre-filter to the low hashes: the probability that fewer than ``sample_size`` rows pass is
    # below 1e-40. Without the filter, every task would send ``sample_size`` rows to the final task.
    fraction = (2 * sample_size + 200) / max(total_count, 1)
    candidates = (
        df.filter(key_hash < int(fraction * _HASH_RANGE)) if fraction < 1 else df
    )
    return run_tests(
        candidates.orderBy(key_hash, key).limit(sample_size), rules
    ).select(
        "column_name",
        "test",
        lit(total_count).cast("long").alias("table_rows"),
        col("element_count").alias("sample_rows"),
        try_divide("failing_rows", "element_count").alias("failing_share"),
    )
