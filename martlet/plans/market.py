"""Market monitoring jobs."""

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, sort_array

from martlet.functions.times import run_stamp
from martlet.operators.alerts.raising import market_alerts
from martlet.operators.alerts.routing import Routing, outbox_messages
from martlet.operators.keyed import repartition_by_keys, union_all
from martlet.operators.prices import (
    analysis,
    forecast,
    indicators,
    resample,
    snapshots,
    ticks,
)
from martlet.operators.prices.anomalies import (
    DEFAULT_THRESHOLDS,
    AlertThresholds,
    detect_anomalies,
)
from martlet.operators.prices.bars import BAR_KEY, scan_bars, deduplicate_bars
from martlet.operators.prices.intervals import load_interval_bars
from martlet.operators.prices.profiles import get_latest_profiles
from martlet.plans import defaults
from martlet.session import run_concurrently
from martlet.sources.landed import source_scan
from martlet.sources.scratch import checkpoint_table
from martlet.sources.snapshots import SnapshotStore
from martlet.sources.warehouse import Warehouse

PERIOD = "3mo"


def technical_indicators(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the fifteen technical indicators for every bar in each symbol's full history."""
    return indicators.with_technical_indicators(
        _load_price_histories(spark, source_dir)
    )


def market_anomaly_backfill(
    spark: SparkSession,
    source_dir: str,
    *,
    thresholds: AlertThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return the alerts that each historical bar would have raised."""
    indicators_df = indicators.alert_indicators(
        _load_price_histories(spark, source_dir)
    )
    return detect_anomalies(indicators_df, BAR_KEY, thresholds)


def company_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest company profile for each symbol, with defaults for missing fields."""
    return get_latest_profiles(source_scan(spark, source_dir, "company_info"))


def market_analysis_report(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    as_of: datetime = defaults.AS_OF,
    symbols: Sequence[str] | None = None,
) -> DataFrame:
    """Save a JSON analysis report for all or selected symbols, and return its key metrics.

    When ``symbols`` is given, existing reports for other symbols are left unchanged.
    """
    report_df = analysis.build_analysis_report(
        _run_analysis(spark, source_dir, as_of, symbols),
        company_profiles(spark, source_dir),
        as_of,
    )
    warehouse = Warehouse(spark, target_dir)
    saved_df = warehouse.save_report(
        report_df, _report_name(as_of, "symbols"), _symbol_filter(symbols)
    )
    return saved_df.selectExpr(
        "symbol",
        "profile.name AS company_name",
        "performance.*",
        "risk.level AS risk_level",
    )


def market_interval_analysis(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    as_of: datetime = defaults.AS_OF,
    requests: Sequence[tuple[str, str]] = defaults.ANALYSIS_REQUESTS,
    symbols: Sequence[str] | None = None,
    snapshot: bool = False,
) -> DataFrame:
    """Run the complete analysis for each ``(period, interval)`` in ``requests``."""
    warehouse = Warehouse(spark, target_dir)
    options = {"as_of": as_of, "symbols": symbols, "snapshot": snapshot}
    analysis_tasks = [
        partial(analyse_interval, warehouse, source_dir, period, interval, **options)
        for period, interval in dict.fromkeys(map(tuple, requests))
    ]
    return union_all(run_concurrently(spark, *analysis_tasks))


def analyse_interval(
    warehouse: Warehouse,
    source_dir: str,
    period: str,
    interval: str,
    *,
    as_of: datetime = defaults.AS_OF,
    symbols: Sequence[str] | None = None,
    snapshot: bool = False,
) -> DataFrame:
    """Save a JSON analysis report per symbol over a trailing period of bars at ``interval``.

    Window sizes are in bars, regardless of the interval. Reports for other requests and symbols
    are left unchanged. With ``snapshot``, the bars and indicators are also saved as CSV.
    Returns the key metrics.
    """
    spark = warehouse.spark
    request_name = f"{period}_{interval}"
    bars_df = load_interval_bars(
        partial(source_scan, spark, source_dir), period, interval, as_of, symbols
    )
    indicators_df = indicators.with_technical_indicators(bars_df)
    if snapshot:
        indicators_df = checkpoint_table(indicators_df)
        snapshot_df = indicators_df.select(
            lit(run_stamp(as_of)).alias("run_stamp"), "*"
        )
        SnapshotStore(warehouse, f"stock_data_{request_name}").save(
            snapshot_df, [as_of], symbols
        )
    profiles_df = company_profiles(spark, source_dir)
    report_df = analysis.build_analysis_report(
        analysis.analyse_symbols(indicators_df), profiles_df, as_of
    )
    saved_df = warehouse.save_report(
        report_df, _report_name(as_of, request_name), _symbol_filter(symbols)
    )
    metrics_df = saved_df.select(
        lit(period).alias("period"),
        lit(interval).alias("bar_interval"),
        "symbol",
        col("profile.name").alias("company_name"),
        "performance.*",
        col("risk.level").alias("risk_level"),
        "technical_summary.trend",
        sort_array("anomalies.alert_kind").alias("alerts"),
        "advice",
    )
    return metrics_df.withColumnRenamed("latest_date", "latest_bar").drop("day_change")


def market_recommendations(
    spark: SparkSession, source_dir: str, *, as_of: datetime = defaults.AS_OF
) -> DataFrame:
    """Return the technical summary and recommendations for each symbol's latest bar."""
    analysis_df = _run_analysis(spark, source_dir, as_of)
    return analysis_df.select("symbol", *analysis.TECHNICAL_COLUMNS, "advice")


def market_overall_summary(
    spark: SparkSession, source_dir: str, *, as_of: datetime = defaults.AS_OF
) -> DataFrame:
    """Return a one-row market summary: alerts, mean volatility and RSI, price changes and risk."""
    return analysis.summarize_market(_run_analysis(spark, source_dir, as_of))


def sector_market_summary(
    spark: SparkSession, source_dir: str, *, as_of: datetime = defaults.AS_OF
) -> DataFrame:
    """Aggregate the latest price changes by sector."""
    bars_df = scan_bars(source_scan(spark, source_dir, "raw_bars"), as_of, PERIOD)
    profiles_df = company_profiles(spark, source_dir)
    return analysis.summarize_sectors(
        analysis.compute_performance_metrics(bars_df), profiles_df
    )


def market_monitoring_run(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    as_of: datetime = defaults.AS_OF,
    period: str = PERIOD,
    thresholds: AlertThresholds = DEFAULT_THRESHOLDS,
    routing: Routing = defaults.ROUTING,
) -> DataFrame:
    """Run the twice-daily monitor: save snapshots and a report, queue alerts, archive old runs.

    Returns the alerts for each symbol's latest bar. Retries with the same ``as_of`` are idempotent.
    """
    warehouse = Warehouse(spark, target_dir)
    bars_df = scan_bars(source_scan(spark, source_dir, "raw_bars"), as_of, period)
    indicators_df = checkpoint_table(indicators.with_technical_indicators(bars_df))

    def save_snapshots() -> None:
        store = SnapshotStore(warehouse)
        store.save(
            indicators_df.select(lit(run_stamp(as_of)).alias("run_stamp"), "*"), [as_of]
        )
        store.archive_aged(as_of)

    def save_reports_and_queue_alerts() -> DataFrame:
        report_df = analysis.build_analysis_report(
            analysis.analyse_symbols(indicators_df, thresholds),
            company_profiles(spark, source_dir),
            as_of,
        )
        saved_df = warehouse.save_report(report_df, _report_name(as_of, "symbols"))
        summary_df = analysis.summarize_market(
            saved_df.select("performance.*", "anomalies")
        )
        alerts_df = market_alerts(analysis.extract_latest_anomalies(saved_df), as_of)
        outbox = warehouse.daily_table("market_alert_outbox")
        run_concurrently(
            spark,
            lambda: warehouse.save_report(summary_df, _report_name(as_of, "summary")),
            lambda: outbox.append_new(
                outbox_messages(alerts_df, routing), ["alert_id", "channel"]
            ),
        )
        return alerts_df

    _, alerts_df = run_concurrently(
        spark, save_snapshots, save_reports_and_queue_alerts
    )
    return alerts_df.select(
        "symbol",
        "alert_kind",
        "bar_date",
        "alert_type",
        "severity",
        "value",
        "threshold",
        "message",
    )


def snapshot_export(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    runs: Sequence[datetime] = defaults.SNAPSHOT_RUNS,
) -> DataFrame:
    """Save each run's bars and indicators as CSV, and return the manifests."""
    return _save_snapshot_runs(spark, source_dir, target_dir, runs).manifests.read()


def snapshot_reload(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    runs: Sequence[datetime] = defaults.SNAPSHOT_RUNS,
) -> DataFrame:
    """Save snapshots for ``runs``, then consolidate all snapshots into one price history."""
    snapshots_df = _save_snapshot_runs(spark, source_dir, target_dir, runs).read()
    price_columns = ("open_price", "high_price", "low_price", "close_price")
    return snapshots.consolidate_snapshots(snapshots_df).select(
        *BAR_KEY,
        *price_columns,
        "volume",
        "data_fetched_at",
        "snapshots",
        "last_run_stamp",
    )


def snapshot_archive(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    runs: Sequence[datetime] = defaults.SNAPSHOT_RUNS,
    as_of: datetime = defaults.ARCHIVE_AS_OF,
) -> DataFrame:
    """Save ``runs``, compress all runs older than 30 days, and return a per-run inventory."""
    store = _save_snapshot_runs(spark, source_dir, target_dir, runs)
    store.archive_aged(as_of)
    return snapshots.build_run_inventory(store.read(), store.archived_runs(), as_of)


def bars_calendar_resample(
    spark: SparkSession,
    source_dir: str,
    *,
    intervals: Sequence[str] = resample.CALENDAR_INTERVALS,
) -> DataFrame:
    """Resample daily bars to five-day, weekly, monthly and quarterly bars."""
    return resample.resample_bars(_load_current_bars(spark, source_dir), intervals)


def ticks_intraday_resample(
    spark: SparkSession,
    source_dir: str,
    *,
    intervals: Sequence[str] = tuple(resample.INTRADAY_INTERVALS),
) -> DataFrame:
    """Resample ticks to OHLCV bars at each intraday interval and at the daily interval."""
    ticks_df = ticks.clean_ticks(source_scan(spark, source_dir, "price_ticks"))
    return resample.resample_ticks(ticks_df, intervals)


def intraday_anomalies(
    spark: SparkSession,
    source_dir: str,
    *,
    minutes: int = 5,
    thresholds: AlertThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return the alerts raised by each intraday bar."""
    indicators_df = ticks.compute_intraday_indicators(
        source_scan(spark, source_dir, "price_ticks"), minutes
    )
    return detect_anomalies(indicators_df, ["symbol", "bucket_start"], thresholds)


def tick_macd(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute exponential moving averages and MACD per tick, for series of any length."""
    return ticks.compute_tick_macd(source_scan(spark, source_dir, "price_ticks"))


def volatility_forecast(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    forecast_from: date = defaults.FORECAST_FROM,
    largest_move: float = forecast.MAX_ABS_RETURN,
) -> DataFrame:
    """Train on the bars before ``forecast_from``, and forecast volatility for the remaining bars.

    Returns are clipped to ``largest_move`` so that stock splits and bad quotes do not skew the fit.
    The ``volatility_model`` report stores the model, its ``fitted`` flag and its holdout error.
    """
    raw_bars_df = source_scan(spark, source_dir, "raw_bars")
    examples_df = checkpoint_table(
        forecast.build_forecast_examples(raw_bars_df, largest_move)
    )
    model = forecast.train_volatility_model(examples_df, forecast_from, largest_move)
    forecasts_df = examples_df.filter(col("bar_date") >= forecast_from).select(
        *BAR_KEY, "realized_volatility", model.predict().alias("predicted_volatility")
    )
    evaluation_df = forecast.evaluate_forecasts(forecasts_df, model)
    Warehouse(spark, target_dir).save_report(evaluation_df, "volatility_model")
    return forecasts_df


def load_volatility_model(warehouse: Warehouse) -> forecast.VolatilityModel:
    """Load the model most recently saved by ``volatility_forecast``."""
    return forecast.VolatilityModel(
        **warehouse.report("volatility_model").first().model.asDict()
    )


def _load_current_bars(spark: SparkSession, source_dir: str) -> DataFrame:
    return deduplicate_bars(source_scan(spark, source_dir, "raw_bars"))


def _load_price_histories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load deduplicated close prices and volumes, repartitioned by symbol.

    A symbol has at most one bar per day, so its history fits in a single task.
    """
    return repartition_by_keys(
        _load_current_bars(spark, source_dir).select(*BAR_KEY, "close_price", "volume"),
        "symbol",
    )


def _run_analysis(
    spark: SparkSession,
    source_dir: str,
    as_of: datetime,
    symbols: Sequence[str] | None = None,
) -> DataFrame:
    bars_df = scan_bars(
        source_scan(spark, source_dir, "raw_bars"), as_of, PERIOD, symbols
    )
    return analysis.analyse_symbols(indicators.with_technical_indicators(bars_df))


def _save_snapshot_runs(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None,
    runs: Sequence[datetime],
) -> SnapshotStore:
    store = SnapshotStore(Warehouse(spark, target_dir))
    if runs:
        store.save(
            snapshots.build_snapshot_rows(
                _load_current_bars(spark, source_dir), runs, PERIOD
            ),
            runs,
        )
    return store


def _symbol_filter(symbols: Sequence[str] | None) -> Column | None:
    return None if symbols is None else col("symbol").isin(list(symbols))


def _report_name(as_of: datetime, suffix: str) -> str:
    return f"market/{run_stamp(as_of)}/{suffix}"
