"""Data quality checks for the raw price feed: validation rules, duplicates, freshness and scores."""

from datetime import datetime
from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr, isnotnull

from martlet.operators.prices.bars import (
    BAR_KEY,
    PRICE_COLUMNS,
    nullify_non_finite_prices,
)
from martlet.operators.quality.gates import with_freshness
from martlet.operators.quality.profiling import quality_level
from martlet.operators.quality.rules import AcceptedRange, AcceptedValues, NotNull, Rule

MAX_PRICE = 10_000

REQUIRED_RULES = tuple(
    map(NotNull, (*BAR_KEY, *PRICE_COLUMNS, "volume", "data_fetched_at"))
)
RANGE_RULES = (
    *(AcceptedRange(name, 0, MAX_PRICE) for name in PRICE_COLUMNS),
    AcceptedRange("volume", minimum=0),
)
ROW_RULES = REQUIRED_RULES + RANGE_RULES


def build_feed_rules(company_info: DataFrame) -> list[Rule]:
    """Build the feed's 16 validation rules, to run on the output of ``nullify_non_finite_prices``."""
    return [*ROW_RULES, AcceptedValues("symbol", company_info.select("symbol"))]


def find_duplicate_bars(raw_bars: DataFrame) -> DataFrame:
    """Return duplicated ``(symbol, bar_date)`` keys, flagging those with conflicting close prices."""
    return (
        nullify_non_finite_prices(
            raw_bars.filter(isnotnull("symbol") & isnotnull("bar_date"))
        )
        .groupBy(*BAR_KEY)
        .agg(
            count("*").alias("n_records"),
            F.min("load_seq").alias("first_load_seq"),
            F.max("load_seq").alias("last_load_seq"),
            count_distinct("close_price").alias("distinct_closes"),
        )
        .filter(col("n_records") > 1)
        .withColumn("conflicting", col("distinct_closes") > 1)
    )


def check_feed_freshness(
    raw_bars: DataFrame,
    company_info: DataFrame,
    as_of: datetime,
    max_delay_hours: int = 24,
) -> DataFrame:
    """Check the age of each symbol's latest bar. Watched symbols with no bars get ERROR status."""
    symbol_stats = (
        raw_bars.unionByName(company_info.select("symbol"), allowMissingColumns=True)
        .filter(isnotnull("symbol"))
        .groupBy("symbol")
        .agg(
            count("load_seq").alias("row_count"), F.max("bar_date").alias("latest_date")
        )
    )
    return with_freshness(symbol_stats, as_of, max_delay_hours)


def score_feed_quality(raw_bars: DataFrame) -> DataFrame:
    """Compute each symbol's completeness, validity and uniqueness, their mean, and a quality level."""
    is_complete = reduce(and_, (~rule.broken() for rule in REQUIRED_RULES))
    is_out_of_range = reduce(or_, (rule.broken() for rule in RANGE_RULES))
    daily_counts = (
        nullify_non_finite_prices(raw_bars.filter(isnotnull("symbol")))
        .groupBy(*BAR_KEY)
        .agg(
            count("*").alias("rows"),
            count_if(is_complete).alias("complete"),
            count_if(is_out_of_range).alias("invalid"),
        )
    )
    row_count = F.sum("rows")
    return (
        daily_counts.groupBy("symbol")
        .agg(
            row_count.alias("row_count"),
            (F.sum("complete") / row_count).alias("completeness"),
            ((row_count - F.sum("invalid")) / row_count).alias("validity"),
            (count("*") / row_count).alias("uniqueness"),
        )
        .withColumn("quality_score", expr("(completeness + validity + uniqueness) / 3"))
        .withColumn("quality_level", quality_level(col("quality_score")))
    )
