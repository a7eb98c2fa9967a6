import math
from datetime import datetime, timedelta, timezone
from decimal import Decimal

from pyspark.sql.functions import col

from martlet.functions import signals, times
from martlet.functions.numbers import negative_discount_amount, finite, money
from martlet.functions.text import contains_pattern, surrogate_key, title_case
from tests.awkward_tables import DST_TRANSITION
from tests.helpers import make_df


def check(spark, function, arg_types, cases):
    """Assert that ``function`` returns the expected value for each ``(*args, expected)`` case."""
    schema = ", ".join(
        f"c{index} {data_type}" for index, data_type in enumerate(arg_types.split())
    )
    df = make_df(spark, schema, [case[:-1] for case in cases])
    results = df.select(function(*map(col, df.columns))).collect()
    assert [value for (value,) in results] == [case[-1] for case in cases]


def test_surrogate_key_distinguishes_null_positions(spark):
    df = make_df(spark, "a int, b int", [(1, 1), (1, None), (None, 1)])
    keys = [key for (key,) in df.select(surrogate_key("a", "b")).collect()]
    assert keys[0] == "ea66c06c1e1c05fa9f1aa39d98dc5bc1"
    assert len(set(keys)) == 3


def test_money_rounds_half_away_from_zero_and_returns_null_for_overflow_or_nan(spark):
    cases = [
        (1.005, Decimal("1.01")),
        (-0.125, Decimal("-0.13")),
        (1e10, None),
        (math.nan, None),
    ]
    check(spark, money, "double", cases)


def test_discount_avoids_floating_point_rounding_error(spark):
    def compute_discount(price, rate):
        return negative_discount_amount(money(price), money(rate))

    check(
        spark,
        compute_discount,
        "double double",
        [(16.5, 0.03, Decimal("-0.50")), (5.0, None, None)],
    )


def test_finite(spark):
    check(spark, finite, "double", [(math.nan, None), (-math.inf, None), (-2.0, -2.0)])


def test_title_case(spark):
    cases = [
        ("top10share", "Top10Share"),
        ("SLA_tier", "Sla Tier"),
        ("_é's", " É'S"),
        ("", ""),
    ]
    check(spark, title_case, "string", cases)


def test_contains_pattern_ignores_ascii_case_only_and_has_no_escape_character(spark):
    cases = [("CAFé", True), ("CAFÉ", False), (None, None)]
    check(spark, lambda text: contains_pattern(text, "café"), "string", cases)
    cases = [("a\\😀\n.z", True), ("a\\.z", False), ("a_.z", False), ("a\\xyz", False)]
    check(spark, lambda text: contains_pattern(text, "a\\_%.z"), "string", cases)


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    for function, expected in [
        (times.stamp, "20250309_023000"),
        (times.iso_text, "2025-03-09T02:30:00.123456"),
        (times.epoch_micros, 1_741_487_400_123_456),
        (lambda ts: times.floor_minutes(ts, 90), datetime(2025, 3, 9, 1, 30)),
    ]:
        check(spark, function, "timestamp_ntz", [(DST_TRANSITION, expected)])


def test_hour_boundaries_counts_boundaries_crossed(spark):
    before = datetime(2025, 1, 1, 23, 59)
    after = datetime(2025, 1, 2, 0, 1)
    cases = [
        (before, after, 1),
        (after, before, -1),
        (after, after.replace(minute=59), 0),
    ]
    check(spark, times.hour_boundaries, "timestamp_ntz timestamp_ntz", cases)


def test_run_stamp_converts_timezone_aware_datetime_to_utc():
    tz = timezone(timedelta(hours=5, minutes=30))
    assert times.run_stamp(datetime(2025, 7, 1, tzinfo=tz)) == "20250630_183000"


def test_daily_performance_thresholds(spark):
    cases = [
        (5.1, "strong_gain"),
        (5.0, "moderate_gain"),
        (2.0, "small_gain"),
        (0.0, "small_loss"),
        (-2.0, "moderate_loss"),
        (-5.0, "strong_loss"),
        (None, "strong_loss"),
    ]
    check(spark, signals.daily_performance, "double", cases)


def test_risk_level_thresholds(spark):
    cases = [
        (0.031, -3.1, "high_risk"),
        (0.031, 3.0, "medium_risk"),
        (0.03, 9.0, "medium_risk"),
        (None, 2.1, "medium_risk"),
        (0.02, 2.0, "low_risk"),
        (None, None, "low_risk"),
    ]
    check(spark, signals.risk_level, "double double", cases)


def test_trend_strength(spark):
    cases = [
        ("bullish", 1, 1, "strong_bullish"),
        ("bullish", 1, 0, "weak_bullish"),
        ("bearish", 0, 0, "strong_bearish"),
        ("bearish", 0, 1, "weak_bearish"),
        ("neutral", 1, 1, "neutral"),
    ]
    check(spark, signals.trend_strength, "string int int", cases)


def test_trading_signal(spark):
    cases = [
        ("bullish", 29.0, 0.19, "high_volume", "strong_buy"),
        ("bullish", 29.0, 0.19, "normal_volume", "buy"),
        ("bullish", 30.0, 0.19, "exceptional_volume", "buy"),
        ("bullish", 49.0, 0.5, "high_volume", "hold"),
        ("bearish", 71.0, 0.81, "exceptional_volume", "strong_sell"),
        ("bearish", 71.0, 0.8, "exceptional_volume", "sell"),
        ("bearish", 50.0, 0.9, "high_volume", "hold"),
        ("neutral", 10.0, 0.0, "high_volume", "hold"),
    ]
    check(spark, signals.trading_signal, "string double double string", cases)


def test_signal_confidence(spark):
    cases = [
        ("bullish", 29.0, "exceptional_volume", "high"),
        ("bearish", 71.0, "exceptional_volume", "high"),
        ("bullish", 71.0, "exceptional_volume", "medium"),
        ("bearish", 71.0, "high_volume", "medium"),
        ("neutral", 29.0, "exceptional_volume", "low"),
        ("bullish", 29.0, "normal_volume", "low"),
    ]
    check(spark, signals.signal_confidence, "string double string", cases)
