"""Small edge-case source tables with nulls, duplicates, ties and malformed text.

All names, addresses and corrupted documents here are synthetic test data.
"""

import json
import math
import random
from datetime import date, datetime, timedelta

NOW = datetime(2025, 7, 1)
MICROSECOND = timedelta(microseconds=1)
# Falls in the DST gap, so this local time does not exist in the test session's time zone.
DST_TRANSITION = datetime(2025, 3, 9, 2, 30, 0, 123456)

TEXTS = [
    None,
    "",
    " padded ",
    'say "hi", \\ twice',
    "two\nlines\r\nthree",
    "Größe 😀",
    "null",
    "#1",
]
SYMBOLS = ["AAA.X", "aaa.x", "AAA.X ", "FLAT.X", 'Q"x,y', "", "SHORT.X", None]
BAD_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -4.0, 10_000.0, 10_000.25]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every source. Ids are non-null; rows sharing a delivery id are identical."""
    builders = [
        orders,
        lineitem,
        raw_bars,
        price_ticks,
        company_info,
        error_events,
        error_resolutions,
        alert_requests,
        check_results,
        asset_writes,
        access_writes,
        metric_updates,
        lineage_writes,
        model_files,
    ]
    rng = random.Random(seed)
    tables = {builder.__name__: builder(rng) for builder in builders}
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def orders(rng):
    return _random_rows(
        rng,
        "o_orderkey",
        60,
        o_custkey=[None, 1, 2],
        o_orderstatus=[None, "P", "O", "F", "f", "X", ""],
        o_totalprice=[
            None,
            math.nan,
            -0.005,
            1.005,
            1e6,
            1_000_000.004,
            1_000_000.005,
            1e10,
            17.5,
        ],
        o_orderdate=[
            None,
            datetime(1989, 12, 31, 23, 59),
            datetime(1990, 1, 1),
            datetime(2001, 6, 30, 23, 59),
            datetime(2001, 8, 1, 18),
        ],
    )


def lineitem(rng):
    rows = _random_rows(
        rng,
        "l_partkey",
        150,
        l_orderkey=[*range(30, 220, 3), *[30] * 30],
        l_linenumber=[None, 1, 2, 3],
        l_quantity=[None, 1.0, 2.675, math.inf],
        l_extendedprice=[
            None,
            math.nan,
            0.125,
            -100.05,
            1000.1,
            9_999_999_999.99,
            1e10,
        ],
        l_discount=[None, 0.0, 0.05, 0.045, -0.1, 9_999_999_999.0],
        l_tax=[None, 0.08, 0.005],
        l_shipdate=[None, datetime(2001, 6, 1) - MICROSECOND, datetime(2001, 6, 1)],
    )
    return _with_duplicates(rng, rows)


def raw_bars(rng):
    rows = []
    for symbol in SYMBOLS:
        close = 100.0
        for days_ago in range(3 if symbol == "SHORT.X" else 190, -3, -1):
            if symbol != "FLAT.X":
                close = max(close + rng.choice([-12, -3, -0.25, 0, 0.5, 3, 12]), 20.0)
            for _ in range(rng.choice([0, 1, 1, 1, 1, 2])):
                day = NOW - timedelta(days=days_ago)
                fetched_at = day + timedelta(hours=rng.choice([0, 11, 12, 16]))
                prices = {
                    "open": close - rng.random() + 0.5,
                    "high": close + 1,
                    "low": close - 1,
                }
                prices["close"] = (
                    close if symbol == "FLAT.X" else close + rng.choice([0, 0.25])
                )
                row = {
                    f"{name}_price": _with_rare_outliers(rng, p, BAD_NUMBERS)
                    for name, p in prices.items()
                }
                row |= {
                    "symbol": symbol,
                    "bar_date": _with_rare_outliers(
                        rng, day.date(), [None, date(1969, 12, 30)]
                    ),
                    "adjusted_close": _with_rare_outliers(rng, close / 3, BAD_NUMBERS),
                    "volume": _with_rare_outliers(
                        rng, rng.choice([0, 10, 10, 20, 90]), [None, -1]
                    ),
                    "data_fetched_at": _with_rare_outliers(
                        rng, fetched_at, [None, DST_TRANSITION]
                    ),
                }
                rows.append((days_ago - _with_rare_outliers(rng, 0, [5]), row))
    rows.sort(key=lambda entry: -entry[0])
    return [row | {"load_seq": 3 * index} for index, (_, row) in enumerate(rows)]


def price_ticks(rng):
    start_time = datetime(2025, 6, 29, 21)
    timestamps = [start_time + timedelta(seconds=150 * step) for step in range(120)]
    rows = _random_rows(
        rng,
        "tick_id",
        900,
        symbol=["AAA.X", "AAA.X", "AAA.X", "aaa.x", ""],
        ts=[
            *timestamps,
            start_time - MICROSECOND,
            DST_TRANSITION,
            datetime(1969, 12, 31, 23, 58),
        ],
        price=[*(100 + step / 4 for step in range(50)), *BAD_NUMBERS],
        volume=[None, 0, 1, 5, 400, -2],
    )
    return _with_duplicates(rng, rows)


def company_info(rng):
    valid_payloads = [
        {},
        {
            "longName": 'Fake "Co" é\n',
            "sector": "Tools",
            "marketCap": 5,
            "fullTimeEmployees": 2,
        },
        {
            "longName": "",
            "sector": "tools",
            "marketCap": 2**62,
            "country": 12,
            "currency": True,
        },
        {
            "sector": None,
            "marketCap": "12",
            "fullTimeEmployees": 1.5,
            "industry": {"a": [1]},
        },
        {
            "Sector": "Upper",
            "nested": {"sector": "Deep"},
            "marketCap": 2**63,
            "website": [1, "a"],
        },
        {"sector": "Tools", "marketCap": -7, "fullTimeEmployees": "many"},
    ]
    invalid_payloads = [
        None,
        "",
        "null",
        "[]",
        '[{"sector": "x"}]',
        '{"sector": "cut',
        "{} x",
        "{'a': 1}",
    ]
    return _random_rows(
        rng,
        "fetch_seq",
        70,
        symbol=[*SYMBOLS[1:-1], *(f"IDLE{index}.X" for index in range(25))],
        fetched_at=[NOW, DST_TRANSITION],
        info=[*map(json.dumps, valid_payloads), *invalid_payloads],
    )


def error_events(rng):
    boundaries = [
        NOW - timedelta(hours=hours) for hours in (-1, 0, 1, 2, 24, 7 * 24, 30 * 24)
    ]
    burst_times = [NOW - timedelta(seconds=rng.uniform(0, 9_000)) for _ in range(80)]
    task_payloads = [
        '{"dag_id": "d\\u00e9", "task_id": "t"}',
        '{"dag_id": 4, "task_id": ""}',
        '{"dag_id": "d", "task_id": null}',
        '{"dag_id": "d", "task_id": "t", "cut": "of',
        '{"outer": {"dag_id": "d", "task_id": "t"}}',
        None,
    ]
    component_operations = [
        ("order_load", "sync"),
        ("order", "load_sync"),
        (None, "x"),
        ("None", None),
    ]
    contexts = [
        {
            "component": component,
            "operation": operation,
            "metadata": payload,
            "user_id": user,
        }
        for component, operation in component_operations
        for payload in task_payloads
        for user in (None, "u1", "u2")
    ]
    rows = _random_rows(
        rng,
        "event_id",
        900,
        ts=[
            *burst_times,
            *(
                boundary + offset * MICROSECOND
                for boundary in boundaries
                for offset in (-1, 0, 1)
            ),
            DST_TRANSITION,
            datetime(1969, 12, 31, 23, 59, 59, 500),
        ],
        error_type=[
            "MemoryError",
            "TimeoutError",
            "KeyError",
            "KeyError",
            "keyerror",
            "OddError",
        ],
        message=[
            "database connection lost",
            "BAD METADATA",
            "api timeout",
            "no Access",
            *TEXTS,
        ],
        severity=[None] * 8 + ["low", "critical", "HIGH", ""],
        category=[None] * 8 + ["business_logic", "network", "Other"],
        stack_trace=[None, "", "😀" * 501, "short"],
        context=[None, *contexts],
    )
    return _with_duplicates(rng, rows)


def error_resolutions(rng):
    return _random_rows(
        rng,
        "seq",
        300,
        event_id=range(400),
        resolution=TEXTS,
        resolved_by=[None, "", "someone"],
        resolved_at=[NOW, DST_TRANSITION, NOW + timedelta(days=1, microseconds=5)],
    )


def alert_requests(rng):
    metadata_keys = [
        None,
        "message",
        "type",
        "top10share",
        "SLA_tier",
        "élan_o'neil",
        "_x__y",
        "",
    ]
    metadata_lists = [
        [
            {"name": rng.choice(metadata_keys), "value": rng.choice(TEXTS)}
            for _ in range(rng.randrange(6))
        ]
        for _ in range(30)
    ]
    rows = _random_rows(
        rng,
        "alert_id",
        200,
        ts=[NOW, DST_TRANSITION, NOW - MICROSECOND],
        alert_type=["system", "system", "security", "data_quality", "SYSTEM", None],
        severity=["low", "medium", "high", "critical", "High", None],
        title=TEXTS,
        message=TEXTS,
        metadata=[None, [None], *metadata_lists],
        recipients=[
            None,
            [],
            [None, " ", ""],
            [" b@x.example ", "a@x.example", "b@x.example"],
        ],
    )
    return _with_duplicates(rng, rows)


def check_results(rng):
    rows = _random_rows(
        rng,
        "observed",
        300,
        run_id=[1, 1, 1, *range(2, 40)],
        run_ts=[
            NOW - timedelta(days=days, microseconds=1) for days in (0, 1, 6, 7, 20)
        ],
        category=["freshness", "volume", "quality", "Volume", "schema"],
        check_name=[*_node_names()[:12], "no node"],
        status=[None, "PASS", "PASS", "FAIL", "ERROR", "pass"],
        success=[None, None, True, False],
        error=TEXTS,
    )
    rows_by_key = {
        (row["run_id"], row["category"], row["check_name"]): row for row in rows
    }
    row_without_outcome = {
        "run_id": 99,
        "run_ts": NOW,
        "category": "schema",
        "check_name": "t",
    }
    return _with_duplicates(rng, [*rows_by_key.values(), row_without_outcome])


def asset_writes(rng):
    timestamps = [
        None,
        "soon",
        "2025-02-30T10:00:00",
        "2025-03-09T02:30:00.25",
        "2025-01-01",
        "",
    ]
    return _random_rows(
        rng,
        "seq",
        200,
        id=["a0"] * 30 + [f"a{index}" for index in range(60)],
        name=[None, "", "LEDGER", "stg_payment", "stgent", "plain"],
        description=[*TEXTS, "CAFÉ", "Café", "STG\nrent"],
        schema_name=[None, "s", "s", "s"],
        table_name=[None, *(f"t{index}" for index in range(25))],
        classification=[
            None,
            "null",
            "confidential",
            "restricted",
            "Restricted",
            "unknown",
        ],
        owner=[None, "team_billing"],
        created_at=timestamps,
        updated_at=timestamps,
        last_accessed=[*timestamps, "2025-01-01T24:00:00", "2025-01-01T10:00:00"],
        quality_level=[None, "good", "Good"],
        quality_score=[None, 0.5, math.nan],
        column_specs=[
            None,
            "",
            "[]",
            '[{"name": "b"}, {"name": "a"}, {"name": "b"}]',
            '[{"na',
        ],
        tags=[None, "", '["PII", "x", "x"]', '["caf\\u00e9", null]', '["cut', "[] []"],
        business_glossary=[None, "", '{"b": "1", "é": null, "B": {"x": 1}}', "{"],
        usage_statistics=[
            None,
            "{}",
            '{"queries_per_day": 3}',
            '{"queries_per_day": "x"}',
            "n/a",
        ],
        lineage=[
            None,
            "{}",
            '{"sources": ["b", "a"]}',
            '{"sources": null}',
            '{"sources": ["a"',
        ],
        compliance_info=[
            None,
            '{"retention_period": "1 year"}',
            '{"retention_period": "x"',
        ],
        metadata=[None, '{"version": "1.0"}', '{"version": 2}', '{"Version": "3"}'],
    )


def access_writes(rng):
    return _random_rows(
        rng,
        "seq",
        400,
        kind=["user", "user", "grant", "grant", "User"],
        id=[f"u{index}" for index in range(90)],
        name=[None, "", "Someone", "Someone"],
        email=[None] * 8
        + ["", "P0@x.example", *(f"p{index}@x.example" for index in range(50))],
        user_role=[None, "null", "analyst"],
        department=[None, "unknown", "sales"],
        created_at=[None, DST_TRANSITION],
        permissions=[None, [], TEXTS],
        user_id=[None, *(f"u{index}" for index in range(100))],
        asset_id=[None, *(f"a{index}" for index in range(70))],
        access_type=[None, "read"],
        expires_at=[None, NOW, NOW + MICROSECOND],
        purpose=TEXTS,
    )


def metric_updates(rng):
    updates = _random_rows(
        rng,
        "update_seq",
        70,
        asset_id=[f"a{index}" for index in range(70)],
        measured_at=[NOW, DST_TRANSITION],
    )
    rows = [
        update
        | {
            "metric_name": name,
            "metric_value": rng.choice(
                [None, math.nan, 0.7, 0.7, 0.8, 0.9, 0.95, 1.0, 1.0]
            ),
            "threshold": rng.choice([None, math.inf, 0.9]),
            "status": rng.choice([None, "", "pass"]),
            "metadata": rng.choice([None, "{"]),
        }
        for update in updates
        for name in rng.sample(TEXTS[1:], rng.randint(1, 3))
    ]
    return _with_duplicates(rng, rows)


def lineage_writes(rng):
    names = _node_names()
    endpoints = [*names[:30], None, "N1", "n1 "]
    table_lists = [
        None,
        [],
        *([rng.choice(endpoints) for _ in range(2)] for _ in range(20)),
    ]
    common_choices = {
        "object_type": [None, "null", "mart"],
        "description": TEXTS,
        "logic": TEXTS,
    }
    nodes = _random_rows(
        rng,
        "seq",
        260,
        kind=["node"],
        name=[None, *names],
        owner=[None, "x", "y", "z"],
        schema_name=[None, "s", "s", "s"],
        table_name=[None, *(f"t{index}" for index in range(40))],
        tags=[None, [], TEXTS],
        column_specs=[None, [None, {"name": "c"}]],
        **common_choices,
    )
    edges = _random_rows(
        rng,
        "seq",
        30,
        kind=["edge"],
        source_name=endpoints,
        target_name=endpoints,
        **common_choices,
    )
    transformations = _random_rows(
        rng,
        "seq",
        12,
        kind=["transformation", "transformation", "Edge"],
        name=[None, "n1", "load", "merge"],
        input_tables=table_lists,
        output_tables=table_lists,
        **common_choices,
    )
    cycle_nodes = names[30:53]
    fixed_edges = [("n2", "n2"), (names[53], names[53]), ("n3", cycle_nodes[5])]
    fixed_edges += zip(cycle_nodes, [*cycle_nodes[1:], cycle_nodes[0]], strict=True)
    edges += [
        {"kind": "edge", "source_name": src, "target_name": dst}
        for src, dst in fixed_edges
    ]
    rows = _with_duplicates(rng, nodes + edges + transformations)
    rng.shuffle(rows)
    return [
        row | {"seq": index, "written_at": DST_TRANSITION - index * MICROSECOND}
        for index, row in enumerate(rows)
    ]


def model_files(rng):
    ref_templates = [
        "{{{{ ref('{}') }}}}",
        '-- {{{{ref("{}")}}}}',
        "{{{{\n\tref('{}\")\r\n}}}}",
        "{{{{ ref( '{}') }}}}",
        "{{{{ REF('{}') }}}}",
        "{{{{ ref('kit', '{}') }}}}",
        "{{{{ source('raw',  \"{}\") }}}}",
        "{{{{ source('raw' , '{}') }}}}",
    ]
    folders = ["", "staging/", "staging_old/a/", "marts/", "Marts/", "x/staging/"]
    files = {
        "staging.sql": "",
        "raw.m1.sql": "",
        "loop.sql": "{{ ref('loop') }} {{ ref('') }}",
    }
    for index in [*range(60), *range(0, 60, 7)]:
        path = f"{rng.choice(folders)}m{index}{_with_rare_outliers(rng, '.sql', ['.SQL', '.sql.bak'])}"
        prior_models = [f"m{parent}" for parent in range(index - 4, index)]
        parents = [
            _with_rare_outliers(rng, rng.choice(prior_models), [f"m{index + 2}"])
            for _ in range(5)
        ]
        files[path] = " ".join(
            rng.choice(ref_templates).format(parent) for parent in parents
        )
    return [{"file_path": path, "sql_text": text} for path, text in files.items()]


def _node_names():
    return [*(f"n{index}" for index in range(56)), "", "Zed", "é", "😀", "\uffee"]


def _random_rows(rng, key, num_rows, **choices):
    """Generate ``num_rows`` rows with a unique ``key`` and other columns sampled from ``choices``."""
    return [
        {key: 3 * index}
        | {name: rng.choice(values) for name, values in choices.items()}
        for index in range(num_rows)
    ]


def _with_rare_outliers(rng, value, outliers):
    return rng.choice(outliers) if rng.random() < 0.02 else value


def _with_duplicates(rng, rows):
    return rows + rng.choices(rows, k=len(rows) // 5)
