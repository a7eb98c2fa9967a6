import math
import statistics
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from martlet.operators.prices import forecast
from martlet.operators.prices.analysis import analyse_symbols
from martlet.plans import defaults, market, market_sql
from martlet.plans.prices_sql import PRICE_HISTORY_MERGE
from martlet.sources.landed import source_scan
from martlet.sources.snapshots import SnapshotStore
from tests.awkward_tables import NOW
from tests.helpers import (
    assert_matches_sql,
    index_by_key,
    make_df,
    write_source_tables,
    run_sql,
    stop_at_commit,
    tuples,
)

MAY, JUNE, JULY = defaults.SNAPSHOT_RUNS


def test_monitoring_run_retry_is_idempotent_and_archives_old_runs(
    spark, awkward_dir, warehouse
):
    market.snapshot_export(spark, awkward_dir, warehouse.root, runs=[MAY])
    with stop_at_commit("summary"):
        market.market_monitoring_run(spark, awkward_dir, warehouse.root)
    alerts = market.market_monitoring_run(spark, awkward_dir, warehouse.root).collect()

    outbox = tuples(
        warehouse.table("market_alert_outbox").read(), "alert_id", "channel"
    )
    expected_message_count = sum(
        4 if alert.severity == "high" else 3 for alert in alerts
    )
    assert len(outbox) == len(set(outbox)) == expected_message_count > 0
    store = SnapshotStore(warehouse)
    snapshot_keys = tuples(store.read([NOW]), "symbol", "bar_date")
    assert len(snapshot_keys) == len(set(snapshot_keys)) > 0
    assert store.archived_runs() == ["20250501_000000"]
    summary_df = warehouse.report("market/20250701_000000/summary")
    assert_matches_sql(summary_df, awkward_dir, market_sql.MARKET_OVERALL_SUMMARY)


def test_report_for_selected_symbols_handles_missing_data(
    spark, awkward_dir, warehouse
):
    selected_symbols = ["AAA.X", "SHORT.X", "NO.BARS"]
    market.market_analysis_report(
        spark, awkward_dir, warehouse.root, symbols=selected_symbols
    )
    reports = index_by_key(warehouse.report("market/20250701_000000/symbols"), "symbol")
    assert set(reports) == {"AAA.X", "SHORT.X"}
    assert reports["AAA.X"].profile is None
    short_history = reports["SHORT.X"]
    assert (short_history.performance.rsi, short_history.risk.level) == (None, "low")
    assert (short_history.technical_summary.trend, short_history.advice[0]) == (
        "bearish",
        "consider_selling",
    )


def test_report_for_selected_symbols_preserves_other_symbols(
    spark, awkward_dir, warehouse
):
    all_symbols = tuples(
        market.market_analysis_report(spark, awkward_dir, warehouse.root), "symbol"
    )
    selected_df = market.market_analysis_report(
        spark, awkward_dir, warehouse.root, symbols=["AAA.X"]
    )
    assert tuples(selected_df, "symbol") == [("AAA.X",)]
    assert (
        tuples(warehouse.report("market/20250701_000000/symbols"), "symbol")
        == all_symbols
    )


def test_hourly_analysis_uses_hourly_bars_and_preserves_other_results(
    spark, warehouse, tmp_path
):
    start = datetime(2025, 6, 30, 9)
    trades = [
        ("A", 0, 10.0),
        ("A", 59, 20.0),
        ("A", 60, 23.0),
        ("A", -600, 1.0),
        ("B", 5, 7.0),
    ]
    ticks = [
        {
            "tick_id": n,
            "symbol": symbol,
            "ts": start + timedelta(minutes=minute),
            "price": price,
        }
        for n, (symbol, minute, price) in enumerate(trades)
    ]
    source_dir = write_source_tables(tmp_path, price_ticks=ticks)
    market.analyse_interval(warehouse, source_dir, "1d", "1h", snapshot=True)
    market.analyse_interval(warehouse, source_dir, "5d", "1m", symbols=["B"])
    rerun_df = market.analyse_interval(
        warehouse, source_dir, "1d", "1h", symbols=["A"], snapshot=True
    )
    (row,) = rerun_df.collect()

    assert (row.bar_count, row.latest_bar) == (2, datetime(2025, 6, 30, 10))
    assert (row.day_change_percent, row.alerts) == (pytest.approx(15), ["price_change"])
    assert tuples(warehouse.report("market/20250701_000000/1d_1h"), "symbol") == [
        ("A",),
        ("B",),
    ]
    manifests_df = SnapshotStore(warehouse, "stock_data_1d_1h").manifests.read()
    assert tuples(manifests_df, "symbol", "records_count") == [("A", 2), ("B", 1)]
    for invalid_request in (("1d", "7m"), ("2wk", "1d")):
        with pytest.raises(ValueError, match="unknown"):
            market.market_interval_analysis(
                spark, source_dir, requests=[invalid_request]
            )


def test_analyse_symbols_handles_missing_indicator_columns(spark):
    schema = """
        symbol string, bar_date date, close_price double, volume long,
        ma_5 double, ma_20 double, ma_50 double, rsi double"""
    bars = [
        ("S", date(2025, 1, day), 100.0, volume, 3.0, 2.0, 1.0, 25.0)
        for day, volume in ((1, 100_000), (2, 500_000))
    ]
    (analysis,) = analyse_symbols(make_df(spark, schema, bars)).collect()
    assert analysis.advice == ["buy_on_dips", "buying_opportunity", "high_volume"]
    assert analysis.macd_trend == "bearish"
    assert [alert.alert_kind for alert in analysis.anomalies] == ["rsi_oversold"]


def test_snapshot_export_overwrites_only_the_given_run(
    spark, awkward_dir, empty_dir, warehouse
):
    before_df = market.snapshot_export(spark, awkward_dir, warehouse.root)
    after_df = market.snapshot_export(spark, empty_dir, warehouse.root, runs=[JUNE])
    assert tuples(after_df) == tuples(
        before_df.filter("run_stamp != '20250601_000000'")
    )

    manifest = after_df.filter(
        "run_stamp = '20250701_000000' AND symbol = 'AAA.X '"
    ).first()
    assert (
        SnapshotStore(warehouse).read([JULY], ["AAA.X "]).count()
        == manifest.records_count
    )


def test_archiving_gzips_old_runs_and_recovers_from_interruption(
    spark, awkward_dir, warehouse
):
    market.snapshot_export(spark, awkward_dir, warehouse.root)
    store = SnapshotStore(warehouse)
    recent_files = sorted(store.read([JUNE, JULY]).inputFiles())
    as_of = JUNE + timedelta(days=31, seconds=-1)
    with stop_at_commit("manifests"):
        store.archive_aged(as_of)
    store.archive_aged(as_of)
    store.archive_aged(as_of)

    archived_files = (
        store.read([MAY]).inputFiles()
        + store.manifests.read(["20250501_000000"]).inputFiles()
    )
    assert {name.split(".", 1)[1].split(".", 1)[1] for name in archived_files} == {
        "csv.gz",
        "json.gz",
    }
    assert sorted(store.read([JUNE, JULY]).inputFiles()) == recent_files
    (expired_list_path,) = Path(
        warehouse.root, "snapshots/stock_data/bars/_expired"
    ).glob("*.txt")
    assert expired_list_path.read_text().split() == store.bars.superseded() != []
    history_df = market.snapshot_reload(spark, awkward_dir, warehouse.root, runs=[])
    assert_matches_sql(history_df, awkward_dir, market_sql.SNAPSHOT_RELOAD)


def test_forecast_covers_all_eligible_bars_with_realized_volatility(spark, source_dir):
    closes_by_symbol = {}
    for symbol, day, _, _, _, close, *_ in sorted(
        run_sql(source_dir, PRICE_HISTORY_MERGE)[1]
    ):
        closes_by_symbol.setdefault(symbol, []).append((day, close))
    expected = {}
    for symbol, bars in closes_by_symbol.items():
        returns = [
            next_close / prev_close - 1
            for (_, prev_close), (_, next_close) in zip(bars, bars[1:])
        ]
        for i, (day, _) in enumerate(bars):
            forward_returns = returns[i : i + 10]
            if i >= 20 and day >= defaults.FORECAST_FROM:
                expected[symbol, day] = (
                    statistics.stdev(forward_returns)
                    if len(forward_returns) == 10
                    else None
                )

    forecasts = market.volatility_forecast(spark, source_dir).collect()
    assert {row[:2]: row.realized_volatility for row in forecasts} == pytest.approx(
        expected
    )
    assert all(0 <= row.predicted_volatility < math.inf for row in forecasts)


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_saved_model_beats_constant_baseline_on_holdout_set(
    spark, data_dir, warehouse, size
):
    source_dir = str(data_dir / size)
    forecasts_df = market.volatility_forecast(spark, source_dir, warehouse.root)
    report = warehouse.report("volatility_model").first()
    assert report.held_out_rows > 1_000 and report.model.fitted
    assert report.model_error < 0.8 * report.constant_error

    examples_df = forecast.build_forecast_examples(
        source_scan(spark, source_dir, "raw_bars")
    )
    holdout_df = examples_df.filter(col("bar_date") >= defaults.FORECAST_FROM)
    rescored_df = holdout_df.select(
        "symbol", "bar_date", market.load_volatility_model(warehouse).predict()
    )
    assert tuples(rescored_df) == tuples(forecasts_df.drop("realized_volatility"))


def test_training_and_features_have_no_lookahead_leakage(spark, awkward_dir):
    raw_df = source_scan(spark, awkward_dir, "raw_bars")
    cutoff = date(2025, 5, 1)
    pre_cutoff_df = forecast.build_forecast_examples(
        raw_df.filter(col("bar_date") < cutoff)
    )
    full_df = forecast.build_forecast_examples(raw_df, block_rows=70)
    model = forecast.train_volatility_model(full_df, cutoff)
    pre_cutoff_model = forecast.train_volatility_model(
        pre_cutoff_df, datetime.max.date()
    )
    assert (model.intercept, model.weights) == (
        pre_cutoff_model.intercept,
        pre_cutoff_model.weights,
    )
    prediction_cols = ("symbol", "bar_date", model.predict())
    assert tuples(
        full_df.filter(col("bar_date") < cutoff).select(*prediction_cols)
    ) == tuples(pre_cutoff_df.select(*prediction_cols))


def test_model_is_marked_unfitted_on_empty_input(spark, empty_dir, warehouse):
    market.volatility_forecast(spark, empty_dir, warehouse.root, largest_move=2)
    model = market.load_volatility_model(warehouse)
    assert (model.fitted, model.largest_move) == (False, 2)
