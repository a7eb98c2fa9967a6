"""Test jobs on small inputs with hand-computed results. All names and documents are synthetic."""

import math
from datetime import date, datetime, timedelta
from functools import partial

import pytest

from martlet.plans import catalog, lineage, market, prices, quality
from tests.awkward_tables import NOW
from tests.helpers import assert_same_rows, write_source_tables

JUNE = partial(date, 2025, 6)


@pytest.fixture
def expect(spark, tmp_path):
    """Return a helper that runs a job on the given tables and checks its leading output columns."""

    def assert_job_output(job, expected_rows, **tables):
        result = job(spark, write_source_tables(tmp_path, **tables)).collect()
        assert_same_rows(
            [row[: len(expected_rows[0])] for row in result], expected_rows
        )

    return assert_job_output


def with_row_numbers(rows, column_name="seq"):
    return [row | {column_name: row_number} for row_number, row in enumerate(rows)]


def bars(*rows):
    """Build raw bars from ``(symbol, day, close)``, each with an optional dict of extra columns."""
    records = [
        dict(*extra, symbol=s, bar_date=d, close_price=c) for s, d, c, *extra in rows
    ]
    return with_row_numbers(records, "load_seq")


def make_fetch_rows(*rows):
    return with_row_numbers(
        [{"symbol": s, "fetched_at": NOW, "info": i} for s, i in rows], "fetch_seq"
    )


def checks(*rows):
    """Build check results from ``(run_id, day, category, check_name, status, success)`` tuples."""
    columns = ("run_id", "run_ts", "category", "check_name", "status", "success")
    return [
        dict(zip(columns, (run_id, datetime(2025, 6, day), *rest)))
        for run_id, day, *rest in rows
    ]


def graph(*edges):
    node_rows = [
        {"kind": "node", "name": n, "schema_name": "s", "table_name": n}
        for n in "abcde"
    ]
    edge_rows = [{"kind": "edge", "source_name": s, "target_name": t} for s, t in edges]
    return with_row_numbers(node_rows + edge_rows)


def test_company_profiles(expect):
    info = make_fetch_rows(
        ("A", '{"longName": "Old", "sector": "Tools"}'),
        (
            "A",
            '{"longName": "New", "marketCap": 5, "fullTimeEmployees": "9", "industry": 7}',
        ),
        ("A", '{"longName": "bad"},{}] junk'),
        ("B", '{"longName": "cut'),
    )
    expect(market.company_profiles, [("A", "New", "N/A", "7", 5, 0)], company_info=info)


def test_sector_market_summary(expect):
    closes = [("A", JUNE(27), 100.0), ("A", JUNE(30), 110.0), ("B", JUNE(2), 100.0)]
    closes += [
        ("B", JUNE(3), 95.0),
        ("C", JUNE(30), 7.0),
        ("D", date(2025, 3, 31), 1.0),
    ]
    info = make_fetch_rows(
        *((s, f'{{"sector": "T", "marketCap": {cap}}}') for s, cap in zip("AB", (1, 4)))
    )
    expected = [("N/A", 1, 0, 0.0, 0.0, 0.0, None), ("T", 2, 1, -5.0, 10.0, 2.5, -2.0)]
    expect(
        market.sector_market_summary,
        expected,
        raw_bars=bars(*closes),
        company_info=info,
    )


def test_bars_calendar_resample(expect):
    raw_bars = bars(
        ("A", JUNE(26), 2.0, {"high_price": 9.0, "low_price": 1.0, "volume": 10}),
        ("A", JUNE(27), 99.0, {"volume": 99}),
        ("A", JUNE(27), 3.0, {"open_price": 4.0, "high_price": 5.0, "volume": 20}),
        ("A", JUNE(30), 6.0),
    )
    first_week = (4.0, 9.0, 1.0, 3.0, 30, 2)
    second_week = (None, None, None, 6.0, None, 1)
    expected = [
        ("A", "5d", JUNE(26), 4.0, 9.0, 1.0, 6.0, 30, 3),
        ("A", "1wk", JUNE(23), *first_week),
        ("A", "1wk", JUNE(30), *second_week),
        ("A", "1mo", JUNE(1), 4.0, 9.0, 1.0, 6.0, 30, 3),
        ("A", "3mo", date(2025, 4, 1), 4.0, 9.0, 1.0, 6.0, 30, 3),
    ]
    expect(market.bars_calendar_resample, expected, raw_bars=raw_bars)


def test_price_feed_checks(expect):
    valid_fields = dict.fromkeys(
        ("open_price", "high_price", "low_price", "adjusted_close"), 1.0
    )
    valid_fields |= {"volume": 1, "data_fetched_at": NOW}
    raw_bars = bars(
        ("A", JUNE(30), 1.0, valid_fields),
        ("A", JUNE(30), 10_001.0, valid_fields),
        ("A", JUNE(30), math.nan, valid_fields),
        ("A", JUNE(27), 1.0, valid_fields),
        ("B", JUNE(29), 1.0, valid_fields),
    )
    scores = [
        ("A", 4, 0.75, 0.75, 0.5, 2 / 3, "poor"),
        ("B", 1, 1.0, 1.0, 1.0, 1.0, "excellent"),
    ]
    expect(prices.price_feed_quality_scores, scores, raw_bars=raw_bars)
    expect(
        prices.price_duplicate_bars,
        [("A", JUNE(30), 3, 0, 2, 2, True)],
        raw_bars=raw_bars,
    )
    freshness = [
        ("A", 4, JUNE(30), 24, True, "PASS"),
        ("B", 1, JUNE(29), 48, False, "FAIL"),
        ("C", 0, None, None, None, "ERROR"),
    ]
    expect(
        prices.price_feed_freshness,
        freshness,
        raw_bars=raw_bars,
        company_info=make_fetch_rows(("C", None)),
    )


def test_quality_history(expect):
    results = checks(
        (1, 1, "volume", "t", "PASS", None),
        (1, 1, "volume", "t", "PASS", None),
        (1, 1, "volume", "u", "ERROR", None),
        (2, 7, "quality", "t", "PASS", False),
        (2, 7, "foreign", "t", "FAIL", None),
        *((3, 8, "volume", name, "FAIL", None) for name in "dcba"),
    )
    trend = [(JUNE(1), 1, 2, 1, 50.0, 50.0), (JUNE(7), 1, 1, 1, 100.0, 200 / 3)]
    trend += [(JUNE(8), 1, 4, 0, 0.0, 20.0)]
    expect(quality.quality_daily_trend, trend, check_results=results)
    counts = [
        (1, "volume", 2, 1, 0, 1),
        (2, "quality", 1, 1, 1, 0),
        (3, "volume", 4, 0, 4, 0),
    ]
    expect(quality.quality_by_category, counts, check_results=results)
    alerts = [
        (1, datetime(2025, 6, 1), "data_quality", "low", 0, []),
        (2, datetime(2025, 6, 7), "data_quality", "medium", 1, ["quality: t"]),
        (
            3,
            datetime(2025, 6, 8),
            "data_quality",
            "high",
            4,
            [f"volume: {n}" for n in "abcd"],
        ),
    ]
    expect(quality.quality_run_alerts, alerts, check_results=results)


def test_catalog_lookup_review_and_integrity(expect):
    metadata_fields = {
        "created_at": "2025-01-02T03:04:05.5",
        "updated_at": "2025-02-30T00:00:00",
        "column_specs": '[{"name": "y"}, {"name": "x"}]',
        "tags": '["a"],[]] junk',
        "business_glossary": '{"b": "", "a": ""}',
        "usage_statistics": '{"queries_per_day": 3}',
        "metadata": '{"version": "2"}',
    }
    assets = [
        {
            "id": "a",
            "name": "A",
            "classification": "public",
            "quality_level": "Good",
            **metadata_fields,
        },
        {"id": "b", "name": "B", "classification": "secret"},
        {"id": "ghost"},
    ]
    access_writes = [
        {
            "kind": "user",
            "id": "evicted",
            "name": "E",
            "email": "e",
            "department": "old",
        },
        {"kind": "user", "id": "u", "name": "U", "email": "e", "department": "bi"},
        {"kind": "grant", "id": "1", "user_id": "u", "asset_id": "b"},
        {"kind": "grant", "id": "1", "user_id": "u", "asset_id": "a"},
        {
            "kind": "grant",
            "id": "2",
            "user_id": "u",
            "asset_id": "a",
            "expires_at": NOW,
        },
        {"kind": "grant", "id": "3", "user_id": "evicted", "asset_id": "ghost"},
        {
            "kind": "grant",
            "id": "4",
            "asset_id": "ghost",
            "expires_at": NOW + timedelta(days=1),
        },
    ]
    tables = {
        "asset_writes": with_row_numbers(assets),
        "access_writes": with_row_numbers(access_writes),
    }

    created_at = datetime(2025, 1, 2, 3, 4, 5, 500_000)
    expected_asset = (
        "a",
        "A",
        created_at,
        None,
        None,
        ["y", "x"],
        None,
        ["a", "b"],
        [],
        3,
        None,
        "2",
    )
    expect(catalog.catalog_asset_lookup, [expected_asset], **tables)
    review = [("bi", "public", 1, 1, 1, 1), ("unknown", "unknown", 2, 0, 1, 1)]
    expect(catalog.catalog_access_review, review, **tables)
    violations = [
        ("asset_classification", "secret", 1),
        ("asset_quality_level", "Good", 1),
        ("grant_asset", "ghost", 2),
        ("grant_user", "evicted", 1),
    ]
    expect(catalog.catalog_integrity_checks, violations, **tables)


def test_restricted_data_and_check_failures_propagate_downstream(expect):
    lineage_writes = graph("ac", "bc", "cd", "db", "ea")
    classifications = {"a": "restricted", "b": "restricted", "d": None, "e": "public"}
    assets = [
        {
            "id": n.upper(),
            "name": n,
            "schema_name": "s",
            "table_name": n,
            "classification": c,
        }
        for n, c in classifications.items()
    ]
    tables = {
        "lineage_writes": lineage_writes,
        "asset_writes": with_row_numbers(assets),
    }
    expect(lineage.restricted_data_spread, [("D", "d", None, 2, 2, "a")], **tables)

    results = checks(
        (1, 1, "volume", "a", "FAIL", None),
        (1, 1, "quality", "b", None, False),
        (1, 1, "volume", "e", "FAIL", None),
        (2, 2, "volume", "e", "PASS", None),
    )
    downstream_nodes = [
        ("b", 1, 3, "a", True),
        ("c", 2, 1, "a", False),
        ("d", 2, 2, "a", False),
    ]
    expect(
        lineage.failed_check_downstream,
        downstream_nodes,
        lineage_writes=lineage_writes,
        check_results=results,
    )
