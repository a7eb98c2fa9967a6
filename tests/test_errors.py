import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col, concat_ws, inline, upper

from martlet.operators.errors import classifier
from martlet.operators.errors.records import error_records
from martlet.operators.errors.templates import mine_message_templates
from martlet.plans import defaults, errors, errors_sql
from martlet.sources.landed import source_scan
from martlet.stores.errors import ErrorStore
from tests.awkward_tables import MICROSECOND, NOW
from tests.helpers import (
    assert_matches_sql,
    index_by_key,
    make_df,
    write_source_tables,
    run_sql,
    count_shuffles_with_column,
    stop_at_commit,
    tuples,
    written_plans,
)

HOUR = timedelta(hours=1)


def events(spark, rows):
    base = {"ts": NOW, "error_type": "OddError"}
    return make_df(
        spark, "error_events", [{"event_id": n} | base | r for n, r in enumerate(rows)]
    )


def query_classified_errors(source_dir, columns):
    return run_sql(
        source_dir, f"WITH {errors_sql.ERROR_CTES} SELECT {columns} FROM records"
    )[1]


def test_classification_respects_rule_precedence_and_caller_overrides(spark):
    rows = [
        {"message": "database connection lost", "error_type": "ConnectionResetError"},
        {"message": "Authorization denied", "error_type": "PermissionError"},
        {"message": "bad metadata", "error_type": "MemoryError"},
        {"message": "api timeout", "error_type": "KeyError"},
        {
            "message": "sql",
            "error_type": "MemoryError",
            "severity": "low",
            "category": "mine",
        },
        {},
    ]
    assert tuples(
        error_records(events(spark, rows)), "event_id", "severity", "category"
    ) == [
        (0, "low", "network"),
        (1, "high", "authentication"),
        (2, "critical", "data_quality"),
        (3, "medium", "performance"),
        (4, "low", "mine"),
        (5, "low", "system"),
    ]


@pytest.mark.parametrize("stop_at", ["error_ledger", "error_patterns"])
def test_overlapping_batches_after_interrupted_ingest_match_full_load(
    spark, awkward, awkward_dir, warehouse, tmp_path, stop_at
):
    log = sorted(awkward["error_events"], key=lambda event: event["ts"])
    first_half = [event for event in log if event["ts"] < log[len(log) // 2]["ts"]]
    with stop_at_commit(stop_at):
        errors.error_log_ingest(
            spark,
            write_source_tables(tmp_path, error_events=first_half),
            warehouse.root,
        )
    ingested = errors.error_log_ingest(spark, awkward_dir, warehouse.root)

    stored = ErrorStore(warehouse).records.read()
    assert tuples(stored, "event_id") == tuples(ingested.filter("retained"), "event_id")
    preserved_columns = ["event_id", "stack_trace", "context"]
    source_df = source_scan(spark, awkward_dir, "error_events")
    assert (
        stored.select(*preserved_columns)
        .exceptAll(source_df.select(*preserved_columns))
        .isEmpty()
    )
    patterns = warehouse.table("error_patterns").read()
    assert_matches_sql(patterns, awkward_dir, errors_sql.ERROR_PATTERNS)
    pattern_key = concat_ws("_", "category", "error_type")
    contexts = (
        warehouse.table("error_contexts").read().withColumn("pattern_key", pattern_key)
    )
    context_counts_sql = (
        f"SELECT * EXCLUDE (context_rank) FROM ({errors_sql.ERROR_PATTERN_CONTEXTS})"
    )
    assert_matches_sql(contexts, awkward_dir, context_counts_sql)
    alert_queries = (errors_sql.ERROR_NOTIFICATIONS, errors_sql.ERROR_RATE_BREACHES)
    alerts = index_by_key(warehouse.table("error_alerts").read(), "alert_id")
    assert len(alerts) == sum(
        len(run_sql(awkward_dir, query)[1]) for query in alert_queries
    )


def test_purge_preserves_history_and_purged_records_are_not_reingested(
    spark, warehouse, tmp_path
):
    def write_batch(name, *rows):
        log = [
            {"event_id": n, "ts": NOW - timedelta(age), "error_type": e}
            for n, age, e in rows
        ]
        return write_source_tables(tmp_path / name, error_events=log)

    first_batch_dir = write_batch(
        "first", (1, 40, "Old"), (2, 40, "Both"), (3, 1, "Both")
    )
    errors.error_retention(spark, first_batch_dir, warehouse.root, days=60)
    second_batch_dir = write_batch(
        "second", (3, 1, "Both"), (4, 2, "Both"), (5, 50, "Both")
    )
    summary = errors.error_retention(spark, second_batch_dir, warehouse.root)
    counts = tuples(summary, "error_type", "occurrences", "kept", "purged")
    assert counts == [("Both", 4, 2, 2), ("Old", 1, 0, 1)]
    (expired_manifest,) = Path(warehouse.root, "error_records", "_expired").glob(
        "*.txt"
    )
    assert [
        path.rpartition("=")[2] for path in expired_manifest.read_text().split()
    ] == ["2025-05-22"]

    resolved = errors.error_resolution_merge(spark, first_batch_dir, warehouse.root)
    assert tuples(resolved, "event_id") == [(3,), (4,)]
    status = tuples(ErrorStore(warehouse).status(), "occurrences", "new_events")
    assert status == [(1, 0), (4, 0)]


def test_rate_breach_is_detected_across_batches_and_day_boundary(spark, warehouse):
    events_df = events(
        spark, [{"ts": NOW + n * HOUR / 4, "severity": "medium"} for n in (1, 2, -1)]
    )
    store = ErrorStore(warehouse)
    for batch_filter in ("event_id < 2", "event_id = 2"):
        store.ingest(events_df.filter(batch_filter), thresholds={"medium": 3})
    assert tuples(store.alerts.read(), "alert_id") == [("rate:1:medium",)]


def test_purge_applies_intraday_cutoff_and_is_idempotent(spark, warehouse):
    cutoff = datetime(2025, 6, 1, 12)
    timestamps = [cutoff - 24 * HOUR, cutoff - MICROSECOND, cutoff, NOW]
    store = ErrorStore(warehouse)
    records_table = store.records
    records_table.append(
        error_records(events(spark, [{"ts": ts} for ts in timestamps]))
    )
    latest_partition_files = records_table.read(["2025-07-01"]).inputFiles()
    for _ in range(2):
        store.purge(cutoff + timedelta(days=30))
        assert tuples(records_table.read(), "ts") == [(cutoff,), (NOW,)]
    assert records_table.read(["2025-07-01"]).inputFiles() == latest_partition_files
    assert records_table.superseded() == []


def test_resolve_handles_late_and_duplicate_requests(spark, awkward_dir, warehouse):
    records = error_records(source_scan(spark, awkward_dir, "error_events"))
    requests = source_scan(spark, awkward_dir, "error_resolutions")
    store = ErrorStore(warehouse)
    store.records.append(records)
    store.resolve(requests.filter("seq > 300"))
    resolved = store.resolve(requests.filter("seq < 600"))

    state = resolved.withColumn("is_resolved", col("requests") > 0)
    assert_matches_sql(state, awkward_dir, errors_sql.ERROR_RESOLUTION_MERGE)
    resolution_columns = ("resolution", "resolved_at", "assigned_to", "requests")
    assert (
        resolved.drop(*resolution_columns)
        .exceptAll(records.drop(*resolution_columns))
        .isEmpty()
    )
    unmatched_df = warehouse.table("error_resolutions_unknown").read()
    assert tuples(unmatched_df, "seq") == tuples(
        requests.filter("event_id % 3 != 0"), "seq"
    )


def test_statistics_report_lists_top_patterns(spark, awkward_dir, warehouse):
    errors.error_statistics(spark, awkward_dir, warehouse.root)
    top_patterns = warehouse.report("errors/20250701_000000").select(
        inline("top_patterns")
    )
    assert_matches_sql(top_patterns, awkward_dir, errors_sql.ERROR_TOP_PATTERNS)


def test_affected_user_estimates_approximate_exact_counts(spark, source_dir):
    users, counts = defaultdict(set), Counter()
    columns = "coalesce(component, 'None'), ts::DATE, context.user_id"
    for *key, user in query_classified_errors(source_dir, columns):
        users[tuple(key)] |= {user} - {None}
        counts[tuple(key)] += 1

    estimates = errors.error_affected_users(spark, source_dir).collect()
    assert {row[:2]: row.errors for row in estimates} == counts
    for component, day, _, daily_estimate, weekly_estimate in estimates:
        weekly_users = set().union(
            *(users.get((component, day - timedelta(n)), ()) for n in range(7))
        )
        assert daily_estimate == pytest.approx(len(users[component, day]), rel=0.05)
        assert weekly_estimate == pytest.approx(len(weekly_users), rel=0.05)


def test_resolution_time_percentiles_are_observed_values_within_rank_tolerance(
    spark, source_dir
):
    latest_resolutions_sql = "SELECT event_id, arg_max(resolved_at, seq) FROM error_resolutions GROUP BY event_id"
    resolved_at = dict(run_sql(source_dir, latest_resolutions_sql)[1])
    durations, counts = defaultdict(list), Counter()
    columns = "severity, coalesce(component, 'None'), event_id, ts"
    for *key, event_id, ts in query_classified_errors(source_dir, columns):
        counts[tuple(key)] += 1
        if event_id in resolved_at:
            durations[tuple(key)].append(
                max((resolved_at[event_id] - ts).total_seconds(), 0)
            )

    groups = errors.error_resolution_times(spark, source_dir).collect()
    assert {row[:2]: row.errors for row in groups} == counts
    for row in groups:
        observed = durations[row[:2]]
        assert (row.resolved, row.resolved_share) == (
            len(observed),
            len(observed) / row.errors,
        )
        for estimate, quantile in ((row.p50_seconds, 0.5), (row.p95_seconds, 0.95)):
            assert estimate in (observed or [None])
            assert sum(seconds < estimate for seconds in observed) <= (
                quantile + 0.01
            ) * len(observed)
            assert sum(seconds <= estimate for seconds in observed) >= (
                quantile - 0.01
            ) * len(observed)


def test_saved_classifier_outperforms_keyword_baseline_on_holdout(
    spark, sample_dir, warehouse
):
    predictions = errors.error_category_classifier(spark, sample_dir, warehouse.root)
    report = warehouse.report("error_classifier").first()
    assert report.model_accuracy >= 0.85 > report.keyword_accuracy

    holdout_df = (
        source_scan(spark, sample_dir, "error_events")
        .filter("ts >= '2025-06-21'")
        .distinct()
    )
    uppercased_df = holdout_df.select(
        "event_id", "error_type", upper("message").alias("message")
    )
    reloaded_predictions = classifier.classify(
        uppercased_df, errors.load_error_classifier(warehouse)
    )
    assert tuples(reloaded_predictions, "event_id", "predicted_category") == tuples(
        predictions, "event_id", "predicted_category"
    )


@pytest.mark.parametrize("source_dir", ["awkward", "empty"], indirect=True)
def test_every_holdout_error_gets_a_category_seen_in_training(spark, source_dir):
    source_rows = run_sql(
        source_dir, "SELECT DISTINCT event_id, ts, category FROM error_events"
    )[1]
    training_categories = {
        category for _, ts, category in source_rows if ts < defaults.CLASSIFY_FROM
    } - {None}
    holdout_rows = [
        (event_id, category)
        for event_id, ts, category in source_rows
        if ts >= defaults.CLASSIFY_FROM
    ]
    predictions = errors.error_category_classifier(spark, source_dir)
    assert tuples(predictions, "event_id", "given_category") == sorted(holdout_rows)
    assert {
        row.predicted_category for row in predictions.collect()
    } <= training_categories


def test_classifier_handles_single_class_and_unlabeled_training_data(spark):
    unlabeled_df = events(spark, [{"error_type": "New"}, {"message": ""}])
    single_class_model = classifier.train_classifier(
        events(spark, [{"category": "network", "message": "x"}])
    )
    assert (
        tuples(
            classifier.classify(unlabeled_df, single_class_model), "predicted_category"
        )
        == [("network",)] * 2
    )
    empty_model = classifier.train_classifier(unlabeled_df)
    assert (
        tuples(classifier.classify(unlabeled_df, empty_model), "predicted_category")
        == [(None,)] * 2
    )


def test_template_mining_recovers_source_templates(spark):
    resources = ["ledger", "Invoice", "quote", "route"]
    users = ["ann", "bo", "cy", "di", "ed"]
    padding = " ".join(["word"] * 3_000)
    messages = [
        *(
            f"{user} may not change the {resource}"
            for resource in resources
            for user in users
        ),
        *(
            f"gave up on {resource}\nafter {n} s"
            for resource in resources
            for n in (5, 120)
        ),
        *(f"{padding} {resource}" for resource in resources),
        *(f"disk is {state}" for state in ("full", "gone")),
        *resources,
        None,
        "",
    ]
    records = error_records(
        events(spark, [{"message": message} for message in messages])
    )
    actual = {
        row.template: row[2:4] for row in mine_message_templates(records).collect()
    }
    assert actual == {
        "<*> may not change the <*>": (20, 20),
        "gave up on <*> after <n> s": (8, 4),
        f"{padding} <*>": (4, 4),
        "disk is full": (1, 1),
        "disk is gone": (1, 1),
        **{resource.lower(): (1, 1) for resource in resources},
        "": (2, 1),
    }


def test_template_mining_handles_multiple_wildcards_and_variable_suffixes(spark):
    rng = random.Random(3)
    templates_by_format = {
        "copy of {} from {} to {} was refused": "copy of <*> from <*> to <*> was refused <...>",
        "api quota for {} is used up": "api quota for <*> is used up <...>",
        "api quota for {} is nearly gone": "api quota for <*> is nearly gone <...>",
    }
    words = "ab cd ef gh ij".split()
    suffixes = ["", "", "", " after 5 s", ": see the log", ", sorry"]
    cases = [
        (
            template,
            message_format.format(*rng.choices(words, k=3)) + rng.choice(suffixes),
        )
        for message_format, template in templates_by_format.items()
        for _ in range(1_000)
    ]
    cases += [("<*> crashed", f"{word} crashed") for word in words]
    cases += [("api quota for <*> is used up <...>", "api quota for rare is used up")]
    records = error_records(
        events(spark, [{"message": message} for _, message in cases])
    )
    actual = dict(tuples(mine_message_templates(records), "template", "occurrences"))
    assert actual == Counter(template for template, _ in cases)


def test_every_error_is_counted_in_exactly_one_template(spark, source_dir):
    templates = index_by_key(
        errors.error_message_templates(spark, source_dir), "template_id"
    )
    assert sum(row.occurrences for row in templates.values()) == len(
        query_classified_errors(source_dir, "1")
    )


def test_ingest_does_not_shuffle_enriched_records_or_alerts(spark, warehouse):
    rows = [
        {"event_id": n % 6, "error_type": "MemoryError", "stack_trace": "s"}
        for n in range(8)
    ]
    store = ErrorStore(warehouse)
    with written_plans() as plans:
        store.ingest(events(spark, rows))
    assert tuples(store.records.read(), "event_id", "stack_trace") == [
        (n, "s") for n in range(6)
    ]
    assert len(index_by_key(store.alerts.read(), "alert_id")) == 12
    shuffle_counts = [
        count_shuffles_with_column(name, plans)
        for name in ("stack_trace", "error_id", "alert_id")
    ]
    assert shuffle_counts == [1, 0, 0]


def test_ingest_and_purge_shuffle_stack_traces_once(spark, tmp_path):
    timestamps = [NOW - timedelta(days=30, hours=hours) for hours in (-3, -2, -1, 30)]
    log = [
        {"event_id": n, "ts": ts, "error_type": "OddError"}
        for n, ts in enumerate(timestamps)
    ]
    source_dir = write_source_tables(tmp_path, error_events=log * 2)
    with written_plans() as plans:
        status = errors.error_retention(spark, source_dir, as_of=NOW + 2 * HOUR)
    assert tuples(status, "kept", "purged", "oldest_kept") == [(2, 2, timestamps[1])]
    assert [
        count_shuffles_with_column(name, plans) for name in ("stack_trace", "alert_id")
    ] == [1, 0]
