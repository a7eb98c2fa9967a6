"""Validation, deduplication and trailing-period filters for daily price bars."""

import math
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    date_sub,
    datediff,
    explode,
    isnotnull,
    lit,
    max_by,
    min_by,
    trunc,
)

from martlet.functions.labels import all_matching_labels
from martlet.functions.numbers import finite
from martlet.functions.times import to_utc
from martlet.operators.keyed import latest_per_key, lookup_join
from martlet.operators.series import BLOCK_ROWS, Series, find_skewed_keys

PRICE_COLUMNS = (
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "adjusted_close",
)
BAR_KEY = ("symbol", "bar_date")

# Deduplicated bars have one row per symbol and day, so a symbol's partition size is bounded by
# its date range, regardless of how many rows it has in the raw feed.
DAILY_SERIES = Series(("symbol",), ("bar_date",))

# Lengths of the named trailing periods, in days or months.
_PERIOD_DAYS = {"1d": 1, "5d": 5}
_PERIOD_MONTHS = {
    "1mo": 1,
    "3mo": 3,
    "6mo": 6,
    "1y": 12,
    "2y": 24,
    "5y": 60,
    "10y": 120,
}
PERIODS = (*_PERIOD_DAYS, *_PERIOD_MONTHS, "ytd", "max")


def nullify_non_finite_prices(raw_bars: DataFrame) -> DataFrame:
    """Replace NaN and infinite prices with null, keeping all rows."""
    return raw_bars.withColumns({name: finite(col(name)) for name in PRICE_COLUMNS})


def is_valid_price(price: Column) -> Column:
    """Check that a price is positive and finite, in a form that allows Parquet predicate pushdown."""
    return (price > 0) & (price < math.inf)


def _is_usable() -> Column:
    return (
        isnotnull("symbol") & isnotnull("bar_date") & is_valid_price(col("close_price"))
    )


def filter_usable_bars(raw_bars: DataFrame) -> DataFrame:
    """Return the rows that have a symbol, a date and a valid close price. Duplicates are kept."""
    return nullify_non_finite_prices(raw_bars.filter(_is_usable()))


def filter_unusable_bars(raw_bars: DataFrame) -> DataFrame:
    """Return the rows rejected by ``filter_usable_bars``, unchanged."""
    return raw_bars.filter(~_is_usable().eqNullSafe(True))


def deduplicate_bars(raw_bars: DataFrame) -> DataFrame:
    """Return the most recently loaded usable row for each symbol and day."""
    return latest_per_key(filter_usable_bars(raw_bars), BAR_KEY, "load_seq")


def find_skewed_symbols(raw_bars: DataFrame, block_rows: int = BLOCK_ROWS) -> list[str]:
    """Return the symbols that may have too many deduplicated bars for a single task."""
    span_days = datediff(F.max("bar_date"), F.min("bar_date")) + 1
    return find_skewed_keys(raw_bars, "symbol", block_rows, at_most=span_days)


def with_version_count(bars: DataFrame, all_versions: DataFrame) -> DataFrame:
    """Add ``versions``, the number of rows in ``all_versions`` with the same symbol and day."""
    version_counts = all_versions.groupBy(*BAR_KEY).agg(count("*").alias("versions"))
    return lookup_join(bars, version_counts, list(BAR_KEY))


def consolidate_history(bars: DataFrame) -> DataFrame:
    """Keep the most recently loaded bar per symbol and day, with the maximum ``versions`` count."""
    latest_bars = latest_per_key(bars, BAR_KEY, "load_seq", versions=F.max("versions"))
    audit_columns = ("load_seq", "versions")
    return latest_bars.select(
        *(c for c in latest_bars.columns if c not in audit_columns), *audit_columns
    )


def in_period(period: str, as_of: datetime) -> Column:
    """Check whether ``bar_date`` falls within the trailing period.

    The period ends with the last UTC day that started strictly before ``as_of``.
    """
    if period not in PERIODS:
        raise ValueError(f"unknown period {period!r}; choose from {', '.join(PERIODS)}")
    as_of_utc = to_utc(as_of)
    bar_date = col("bar_date")
    as_of_date = lit(as_of_utc.date())
    has_started = bar_date <= (as_of_utc - timedelta(microseconds=1)).date()
    if period in _PERIOD_DAYS:
        return has_started & (bar_date >= date_sub(as_of_date, _PERIOD_DAYS[period]))
    if period in _PERIOD_MONTHS:
        return has_started & (
            bar_date >= add_months(as_of_date, -_PERIOD_MONTHS[period])
        )
    return (
        has_started & (bar_date >= trunc(as_of_date, "year"))
        if period == "ytd"
        else has_started
    )


def scan_bars(
    raw_bars: DataFrame,
    as_of: datetime,
    period: str = "1mo",
    symbols: Sequence[str] | DataFrame | None = None,
) -> DataFrame:
    """Return the deduplicated bars in a trailing period, optionally filtered to ``symbols``."""
    bars = deduplicate_bars(raw_bars.filter(in_period(period, as_of)))
    if isinstance(symbols, DataFrame):
        return bars.join(get_watched_symbols(symbols), "symbol", "left_semi")
    return bars if symbols is None else bars.filter(col("symbol").isin(list(symbols)))


def get_watched_symbols(company_info: DataFrame) -> DataFrame:
    """Return the distinct symbols for which company information is fetched."""
    return company_info.select("symbol").distinct()


def compute_period_coverage(
    raw_bars: DataFrame,
    symbols: DataFrame,
    as_of: datetime,
    periods: Sequence[str] = PERIODS,
) -> DataFrame:
    """Summarize ``scan_bars`` per period and symbol: bar count, and first and last date and close."""
    matching_periods = all_matching_labels(
        {period: in_period(period, as_of) for period in periods}
    )
    return (
        scan_bars(raw_bars, as_of, "max", symbols)
        .withColumn("period", explode(matching_periods))
        .groupBy("period", "symbol")
        .agg(
            count("*").alias("bar_count"),
            F.min("bar_date").alias("first_date"),
            F.max("bar_date").alias("last_date"),
            min_by("close_price", "bar_date").alias("first_close"),
            max_by("close_price", "bar_date").alias("last_close"),
        )
    )
