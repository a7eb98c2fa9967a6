from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from martlet.operators.prices import indicators, ticks
from martlet.operators.prices.anomalies import AlertThresholds, detect_anomalies
from martlet.operators.prices.bars import scan_bars
from martlet.operators.prices.performance import fct_price_performance
from martlet.operators.prices.resample import resample_bars, resample_ticks
from martlet.operators.prices.staging import stg_prices
from martlet.operators.quality.rules import AcceptedRange
from martlet.plans import market_sql, prices, prices_sql
from martlet.plans.steps import QualityError
from martlet.sources.landed import source_scan
from tests.awkward_tables import NOW
from tests.helpers import (
    assert_matches_sql,
    make_df,
    write_source_tables,
    physical_plan,
    stop_at_commit,
    tuples,
)


def make_daily_bars(spark, closes, volumes=None):
    rows = [
        {
            "load_seq": day,
            "symbol": "S",
            "bar_date": date(2025, 1, 1) + timedelta(days=day),
            "open_price": closes[0],
            "close_price": close,
            "volume": 100 if volumes is None else volumes[day],
        }
        for day, close in enumerate(closes)
    ]
    return make_df(spark, "raw_bars", rows)


@pytest.fixture(scope="module")
def raw(spark, awkward_dir):
    return source_scan(spark, awkward_dir, "raw_bars")


def test_macd_matches_known_values(spark):
    bars_df = make_daily_bars(spark, [37959.78515625, 38127.5078125, 37737.796875])
    result_pdf = (
        indicators.with_technical_indicators(bars_df).orderBy("bar_date").toPandas()
    )
    assert list(result_pdf.macd) == pytest.approx(
        [0, 3.7630083133044536, -7.2900933540731785]
    )
    assert list(result_pdf.macd_signal) == pytest.approx(
        [0, 2.0905601740580297, -1.753969960421973]
    )


def test_indicators_match_numpy_and_require_full_windows(spark):
    rng = np.random.default_rng(3)
    closes = rng.uniform(1_000, 1_100, 50)
    volumes = rng.integers(10**5, 10**6, 50)
    result_pdf = indicators.with_technical_indicators(
        make_daily_bars(spark, closes, volumes)
    ).toPandas()

    non_null_counts = result_pdf[
        ["ma_5", "rsi", "ma_20", "volatility", "ma_50", "macd"]
    ].count()
    assert list(non_null_counts) == [46, 37, 31, 30, 1, 50]
    deltas = np.diff(closes)
    expected = {
        "ma_50": closes.mean(),
        "rsi": 100 * deltas[-14:].clip(min=0).sum() / np.abs(deltas[-14:]).sum(),
        "bb_lower": closes[-20:].mean() - 2 * closes[-20:].std(ddof=1),
        "volume_ratio": volumes[-1] / volumes[-20:].mean(),
        "price_change_5d": closes[-1] / closes[-6] - 1,
        "volatility": (deltas / closes[:-1])[-20:].std(ddof=1),
    }
    assert dict(
        result_pdf.sort_values("bar_date").iloc[-1][list(expected)]
    ) == pytest.approx(expected)


def test_constant_price_has_neutral_trend(spark):
    staged_df = stg_prices(make_daily_bars(spark, [0.1] * 70), NOW)
    indicators_df = staged_df.select(
        "trend_direction", "bb_position", "rsi_14", "ma_20"
    ).distinct()
    assert tuples(indicators_df) == [("neutral", 0.5, 0.0, 0.1)]
    flags_df = fct_price_performance(staged_df).select(
        "above_ma_20", "above_ma_50", "ma_20_above_ma_50"
    )
    assert tuples(flags_df.distinct()) == [(0, 0, 0)]


def test_fact_plan_has_one_shuffle_and_one_sort(raw):
    plan = physical_plan(fct_price_performance(stg_prices(raw, NOW)))
    assert (plan.count("Exchange"), plan.count("Sort [")) == (1, 1)


def test_models_match_sql_when_symbols_are_split_into_blocks(raw, awkward_dir):
    staged_df = stg_prices(raw, NOW, block_rows=60)
    assert "_block" in physical_plan(staged_df)
    assert_matches_sql(staged_df, awkward_dir, prices_sql.PRICE_STAGING_MODEL)
    fact_df = fct_price_performance(staged_df, block_rows=60)
    assert_matches_sql(fact_df, awkward_dir, prices_sql.PRICE_PERFORMANCE_FACT)


def test_macd_for_skewed_symbol_matches_pandas_across_blocks(spark):
    tick_prices = 100 * np.exp(np.random.default_rng(5).normal(0, 0.01, 7_000).cumsum())
    trades = [
        (n, "S", NOW + timedelta(days=n // 5_000), p, 1)
        for n, p in enumerate(tick_prices)
    ]
    macd_df = ticks.compute_tick_macd(
        make_df(spark, "price_ticks", trades + trades[:50]), block_rows=2_100
    )
    assert "_block" in physical_plan(macd_df)

    ema_by_span = {
        span: pd.Series(tick_prices).ewm(span=span).mean() for span in (12, 26)
    }
    expected_macd = ema_by_span[12] - ema_by_span[26]
    result_pdf = macd_df.orderBy("tick_id").toPandas()
    np.testing.assert_allclose(result_pdf.macd, expected_macd, atol=1e-9)
    np.testing.assert_allclose(
        result_pdf.macd_signal, expected_macd.ewm(span=9).mean(), atol=1e-9
    )


def test_intraday_alerts_match_sql_when_split_into_blocks(spark, awkward_dir):
    ticks_df = source_scan(spark, awkward_dir, "price_ticks")
    indicators_df = ticks.compute_intraday_indicators(ticks_df, block_rows=25)
    assert "_block" in physical_plan(indicators_df)
    alerts_df = detect_anomalies(indicators_df, ["symbol", "bucket_start"])
    assert_matches_sql(alerts_df, awkward_dir, market_sql.INTRADAY_ANOMALIES)


def test_alerts_require_threshold_breach_and_ignore_missing_indicators(spark):
    data = [(1, 0.05, 70.0), (2, -0.1, 83.0), (3, 0.11, float("nan")), (4, None, 29.0)]
    indicators_df = make_df(spark, "id int, price_change double, rsi double", data)
    assert tuples(
        detect_anomalies(indicators_df, ["id"]), "id", "alert_kind", "severity"
    ) == [
        (2, "price_change", "medium"),
        (2, "rsi_overbought", "medium"),
        (3, "price_change", "high"),
        (4, "rsi_oversold", "medium"),
    ]
    lenient_thresholds = AlertThresholds(
        price_change_percent=20, rsi_overbought=90, rsi_oversold=10
    )
    assert detect_anomalies(indicators_df, ["id"], lenient_thresholds).isEmpty()


def test_period_includes_partial_current_day_and_pushes_down_date_filter(spark, raw):
    bars_df = make_daily_bars(spark, [1.0] * 10)
    assert scan_bars(bars_df, datetime(2025, 1, 8), "5d").count() == 5
    assert scan_bars(bars_df, datetime(2025, 1, 8, 9), "5d").count() == 6
    assert scan_bars(bars_df, NOW, "max", ["unknown"]).isEmpty()
    scan_plan = physical_plan(scan_bars(raw, NOW, "1mo")).split("FileScan")[1]
    assert "(bar_date" in scan_plan.split("PushedFilters")[1]


def test_rejects_unknown_periods_and_intervals(raw):
    with pytest.raises(ValueError, match="unknown period"):
        scan_bars(raw, NOW, "7w")
    with pytest.raises(ValueError, match="choose intervals"):
        resample_bars(raw, ["5m"])


def test_resampling_to_1h_matches_60m(spark, awkward_dir):
    ticks_df = ticks.clean_ticks(source_scan(spark, awkward_dir, "price_ticks"))
    hourly_df = resample_ticks(ticks_df, ["1h"]).drop("bar_interval")
    sixty_minute_df = resample_ticks(ticks_df, ["60m", "90m"]).where(
        "bar_interval = '60m'"
    )
    assert tuples(hourly_df) == tuples(sixty_minute_df.drop("bar_interval"))


def test_every_raw_row_is_either_clean_or_quarantined(
    spark, raw, awkward_dir, warehouse
):
    prices.price_source_quarantine(spark, awkward_dir, warehouse.root)
    clean_df, quarantined_df = (
        warehouse.table(f"price_feed_{name}").read() for name in ("clean", "quarantine")
    )
    assert sorted(
        tuples(clean_df, "load_seq") + tuples(quarantined_df, "load_seq")
    ) == tuples(raw, "load_seq")
    assert quarantined_df.drop("broken_rules").exceptAll(raw).isEmpty()


def test_source_validation_applies_custom_rules(spark, sample_dir):
    passing_rules, failing_rules = (
        [AcceptedRange("close_price", maximum=limit)] for limit in (10**9, 1)
    )
    assert (
        prices.price_source_tests(
            spark, sample_dir, rules=passing_rules, strict=True
        ).count()
        == 1
    )
    with pytest.raises(QualityError, match="close_price"):
        prices.price_source_tests(spark, sample_dir, rules=failing_rules, strict=True)


def test_history_merge_is_idempotent_and_order_independent(raw, awkward_dir, warehouse):
    batches = {name: raw.where(f"load_seq % 2 = {name}") for name in ("1", "0")}
    prices.merge_price_batch(warehouse, batches["1"])
    with stop_at_commit("price_history", committed=True):
        prices.merge_price_batch(warehouse, batches["0"])
    for name in ("0", "1"):
        prices.merge_price_batch(warehouse, batches[name])

    history_df = warehouse.table("price_history").read()
    assert_matches_sql(history_df, awkward_dir, prices_sql.PRICE_HISTORY_MERGE)
    merged_count = sum(versions for (versions,) in tuples(history_df, "versions"))
    assert (
        merged_count + warehouse.table("price_history_rejects").read().count()
        == raw.count()
    )


def test_history_merge_picks_up_new_bars_in_existing_source(
    spark, awkward, warehouse, tmp_path
):
    for rows in (awkward["raw_bars"][::2], awkward["raw_bars"]):
        source_dir = write_source_tables(tmp_path / "feed", raw_bars=rows)
        history_df = prices.price_history_merge(
            spark, source_dir, warehouse.root, cutoffs=[]
        )
        assert_matches_sql(history_df, source_dir, prices_sql.PRICE_HISTORY_MERGE)
