"""Price feed jobs: models, data quality tests and the price history table."""

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, struct, trunc

from martlet.functions.times import timestamp_literal
from martlet.operators.prices import bars, feed_quality
from martlet.operators.prices.performance import screen_trading_signals
from martlet.operators.prices.staging import stg_prices
from martlet.operators.quality.profiling import profile_columns
from martlet.operators.quality.rules import Rule
from martlet.operators.quality.suites import Suite, run_sampled_tests, with_broken_rules
from martlet.plans import defaults
from martlet.plans.steps import store_test_results
from martlet.session import run_concurrently
from martlet.sources.landed import source_scan
from martlet.sources.scratch import RollingCheckpoint
from martlet.sources.warehouse import Warehouse
from martlet.stores.models import PRICE_MODELS, ModelStore


def price_staging_model(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    as_of: datetime = defaults.AS_OF,
    kind: str = "view",
) -> DataFrame:
    """Publish ``stg_prices``: usable bars with candle metrics, indicators and classifications."""
    store = ModelStore(Warehouse(spark, target_dir))
    return store.publish(["stg_prices"], source_dir, as_of, {"prices": kind})[
        "stg_prices"
    ]


def price_performance_fact(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    as_of: datetime = defaults.AS_OF,
    kind: str = "view",
) -> DataFrame:
    """Publish ``fct_price_performance`` (price changes, signals) and upstream ``stg_prices``."""
    store = ModelStore(Warehouse(spark, target_dir))
    published = store.publish(list(PRICE_MODELS), source_dir, as_of, {"prices": kind})
    return published["fct_price_performance"]


def trading_signal_screen(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the bars that trigger a buy or sell signal, given the moving average trend."""
    return screen_trading_signals(
        stg_prices(source_scan(spark, source_dir, "raw_bars"), defaults.AS_OF)
    )


def price_source_tests(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    rules: Sequence[Rule] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run the feed's default data tests, or ``rules`` if given, and store the results."""
    suites = build_price_suites(spark, source_dir, rules)
    results_df = store_test_results(
        Warehouse(spark, target_dir), "price_test", suites, strict
    )
    return results_df.select(
        "column_name", "test", "failures", "failing_rows", "status"
    )


def price_source_quarantine(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    rules: Sequence[Rule] | None = None,
) -> DataFrame:
    """Split the feed into clean and quarantine tables, and return one row per rule violation."""
    raw_df = source_scan(spark, source_dir, "raw_bars")
    normalized_df = bars.nullify_non_finite_prices(
        raw_df.withColumn("as_landed", struct("*"))
    )
    flagged_df = with_broken_rules(
        normalized_df, rules or _load_feed_rules(spark, source_dir)
    )
    flagged_df = flagged_df.select("as_landed.*", "broken_rules")
    is_clean = F.size("broken_rules") == 0
    warehouse = Warehouse(spark, target_dir)
    clean_df = flagged_df.filter(is_clean).drop("broken_rules")
    _, quarantine_df = run_concurrently(
        spark,
        lambda: warehouse.table("price_feed_clean").replace(clean_df),
        lambda: warehouse.table("price_feed_quarantine").replace(
            flagged_df.filter(~is_clean)
        ),
    )
    return quarantine_df.select("*", inline("broken_rules")).select(
        "load_seq", "column_name", "test", "symbol", "bar_date", "bad_value"
    )


def price_suite_sampled(
    spark: SparkSession, source_dir: str, *, size: int = 10_000
) -> DataFrame:
    """Estimate the failure rate of each row-level test from a sample of ``size`` rows."""
    normalized_df = bars.nullify_non_finite_prices(
        source_scan(spark, source_dir, "raw_bars")
    )
    return run_sampled_tests(normalized_df, feed_quality.ROW_RULES, "load_seq", size)


def price_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile the numeric columns (counts, min/max, quantiles) to help choose range limits."""
    raw_df = source_scan(spark, source_dir, "raw_bars")
    return profile_columns(raw_df, [*bars.PRICE_COLUMNS, "volume"])


def price_duplicate_bars(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return duplicate (symbol, date) keys and whether their records conflict."""
    return feed_quality.find_duplicate_bars(source_scan(spark, source_dir, "raw_bars"))


def price_feed_freshness(
    spark: SparkSession, source_dir: str, *, as_of: datetime = defaults.AS_OF
) -> DataFrame:
    """Return the age of each symbol's latest bar, to detect stale or missing feeds."""
    raw_df, info_df = (
        source_scan(spark, source_dir, name) for name in ("raw_bars", "company_info")
    )
    return feed_quality.check_feed_freshness(raw_df, info_df, as_of)


def price_feed_quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each symbol's feed on completeness, validity and uniqueness."""
    return feed_quality.score_feed_quality(source_scan(spark, source_dir, "raw_bars"))


def price_period_scan(
    spark: SparkSession,
    source_dir: str,
    *,
    as_of: datetime = defaults.AS_OF,
    periods: Sequence[str] = bars.PERIODS,
) -> DataFrame:
    """Summarize the bars available in each trailing period for each tracked symbol."""
    raw_df, info_df = (
        source_scan(spark, source_dir, name) for name in ("raw_bars", "company_info")
    )
    return bars.compute_period_coverage(raw_df, info_df, as_of, periods)


def price_history_merge(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    cutoffs: Sequence[datetime] = defaults.FETCH_CUTOFFS,
) -> DataFrame:
    """Merge the raw bars into the history table, in batches split by fetch time.

    The load is incremental: rows are identified by ``load_seq``, so a rerun adds only new rows.
    """
    raw_df = source_scan(spark, source_dir, "raw_bars")
    warehouse = Warehouse(spark, target_dir)
    fetched_at = col("data_fetched_at")
    for start, end in pairwise([None, *sorted(cutoffs), None]):
        batch_df = (
            raw_df
            if start is None
            else raw_df.filter(fetched_at >= timestamp_literal(start))
        )
        batch_df = (
            batch_df
            if end is None
            else batch_df.filter(
                fetched_at.isNull() | (fetched_at < timestamp_literal(end))
            )
        )
        merge_price_batch(warehouse, batch_df)
    return warehouse.table("price_history").read()


def merge_price_batch(warehouse: Warehouse, raw_df: DataFrame) -> None:
    """Upsert raw bars into ``price_history``, rewriting only the quarter partitions with new rows.

    The ``price_history_loads`` table logs the merged rows. It is appended to last and version
    counts are derived from it, so rerunning a batch is idempotent.
    """
    quarter = trunc("bar_date", "quarter")
    history_table = warehouse.table("price_history", part_of=quarter, key=bars.BAR_KEY)
    load_log = warehouse.table("price_history_loads", part_of=quarter)

    def merge_new_bars() -> None:
        checkpoint = RollingCheckpoint(warehouse.spark)
        unmerged_df = load_log.new_rows(bars.filter_usable_bars(raw_df), ["load_seq"])
        new_df, quarters = checkpoint.save_and_list(unmerged_df, quarter.cast("string"))
        new_keys_df = new_df.select(*bars.BAR_KEY, "load_seq")
        all_keys_df = (
            new_keys_df.union(load_log.read(quarters))
            if load_log.exists()
            else new_keys_df
        )
        history_table.merge(
            bars.with_version_count(new_df, all_keys_df), bars.consolidate_history
        )
        load_log.append(new_keys_df)
        checkpoint.discard()

    rejects_table = warehouse.table("price_history_rejects")
    run_concurrently(
        warehouse.spark,
        merge_new_bars,
        lambda: rejects_table.append_new(
            bars.filter_unusable_bars(raw_df), ["load_seq"]
        ),
    )


def build_price_suites(
    spark: SparkSession, source_dir: str, rules: Sequence[Rule] | None = None
) -> dict[str, Suite]:
    """Build the test suites for the price feed, treating non-finite prices as null."""
    normalized_df = bars.nullify_non_finite_prices(
        source_scan(spark, source_dir, "raw_bars")
    )
    return {"raw_bars": (normalized_df, rules or _load_feed_rules(spark, source_dir))}


def _load_feed_rules(spark: SparkSession, source_dir: str) -> list[Rule]:
    return feed_quality.build_feed_rules(source_scan(spark, source_dir, "company_info"))
