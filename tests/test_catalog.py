import random

import pytest

from martlet.operators.catalog.search import SearchQuery
from martlet.plans import catalog, catalog_sql
from martlet.sources.landed import source_scan
from martlet.sources.warehouse import Warehouse
from martlet.stores.catalog import CatalogStore
from tests.awkward_tables import NOW
from tests.helpers import (
    assert_matches_sql,
    make_df,
    write_source_tables,
    stop_at_commit,
    tuples,
)


def test_batched_user_upserts_match_sequential_writes(spark, warehouse):
    rng = random.Random(2)
    log = [
        {"seq": seq, "kind": "user", "name": "n", "id": f"u{rng.randrange(25)}"}
        | {"email": rng.choice([None, *"abcdefghijklmnopA"])}
        for seq in range(120)
    ]
    expected = []
    for write in log:
        expected = [
            row
            for row in expected
            if row["id"] != write["id"]
            and (not row["email"] or row["email"] != write["email"])
        ] + [write]

    rng.shuffle(log)
    store = CatalogStore(warehouse)
    for batch in (log[:40], log[40:80], log[80:], log[:40]):
        store.write_users(make_df(spark, "access_writes", batch))
    assert tuples(store.read().users, "seq") == [(row["seq"],) for row in expected]


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        (
            catalog.catalog_asset_upsert,
            "catalog_assets",
            catalog_sql.CATALOG_ASSET_UPSERT,
        ),
        (catalog.catalog_user_upsert, "catalog_users", catalog_sql.CATALOG_USER_UPSERT),
        (
            catalog.catalog_grant_upsert,
            "catalog_grants",
            catalog_sql.CATALOG_GRANT_UPSERT,
        ),
        (
            catalog.catalog_metric_replace,
            "catalog_metrics",
            catalog_sql.CATALOG_METRIC_REPLACE,
        ),
    ],
    ids=["assets", "users", "grants", "metrics"],
)
def test_interrupted_merge_leaves_readable_table_and_can_be_retried(
    spark, awkward_dir, warehouse, job, table, statement
):
    with stop_at_commit(table, number=2):
        job(spark, awkward_dir, warehouse.root)
    assert not warehouse.table(table).read().isEmpty()
    assert_matches_sql(
        job(spark, awkward_dir, warehouse.root, batches=3), awkward_dir, statement
    )


def test_writes_with_null_name_are_quarantined_once(spark, awkward_dir, warehouse):
    for _ in range(2):
        catalog.catalog_asset_upsert(spark, awkward_dir, warehouse.root, batches=1)
    null_name_df = source_scan(spark, awkward_dir, "asset_writes").filter(
        "name IS NULL"
    )
    rejects = warehouse.table("catalog_assets_rejects").read()
    assert tuples(rejects, "seq") == tuples(null_name_df, "seq")


def test_scoring_updates_only_score_columns_and_survives_upsert_replay(
    spark, awkward, awkward_dir, warehouse, tmp_path
):
    before = catalog.catalog_asset_upsert(spark, awkward_dir, warehouse.root, batches=1)
    metrics_only_dir = write_source_tables(
        tmp_path / "metrics", metric_updates=awkward["metric_updates"]
    )
    scores = catalog.catalog_asset_scoring(spark, metrics_only_dir, warehouse.root)
    assert_matches_sql(scores, awkward_dir, catalog_sql.CATALOG_ASSET_SCORING)

    after = catalog.catalog_asset_upsert(spark, awkward_dir, warehouse.root)
    score_columns = ("quality_score", "quality_level", "updated_at")
    assert tuples(after.drop(*score_columns)) == tuples(before.drop(*score_columns))
    assert tuples(after, "id", *score_columns[1:]) == tuples(
        scores, "id", *score_columns[1:]
    )


@pytest.mark.parametrize(
    ("source_dir", "advice"), [("awkward", 2), ("empty", 4)], indirect=["source_dir"]
)
def test_report_is_single_document_with_recommendations(
    spark, source_dir, warehouse, advice
):
    metrics = catalog.catalog_report(spark, source_dir, warehouse.root).collect()
    (document,) = warehouse.report("catalog/20250701_000000").collect()
    summary = [("summary", *item) for item in document.summary.asDict().items()]
    breakdowns = warehouse.table(document.breakdowns.table, "json").read().collect()
    assert sorted(map(tuple, summary + breakdowns)) == sorted(map(tuple, metrics))
    assert len(document.advice) == advice


def test_report_is_single_document_with_high_cardinality_classification(
    spark, warehouse, tmp_path
):
    assets = [
        {"seq": n, "id": str(n), "name": "", "classification": str(n)}
        for n in range(10_001)
    ]
    catalog.catalog_report(
        spark, write_source_tables(tmp_path, asset_writes=assets), warehouse.root
    )
    (document,) = warehouse.report("catalog/20250701_000000").collect()
    assert (document.summary.total_assets, document.breakdowns.rows) == (10_001, 10_002)


def test_new_session_searches_scored_catalog_without_source_logs(
    spark, warehouse, tmp_path
):
    assets = [
        {"seq": n, "id": i, "name": "x", "quality_level": "good"}
        for n, i in enumerate("ab")
    ]
    metric = {"update_seq": 1, "asset_id": "a", "metric_name": "m", "measured_at": NOW}
    source_dir = write_source_tables(
        tmp_path, asset_writes=assets, metric_updates=[metric | {"metric_value": 0.25}]
    )
    result_df = catalog.catalog_store_run(spark, source_dir, warehouse.root)
    assert tuples(result_df.filter("section LIKE 'search%'")) == [
        ("scored", "search_poor", "a", 0.25)
    ]
    stored_assets = tuples(CatalogStore(warehouse).assets.read())
    catalog.catalog_store_run(spark, source_dir, warehouse.root)

    write_source_tables(tmp_path)
    reopened_store = CatalogStore(Warehouse(spark.newSession(), warehouse.root))
    assert tuples(reopened_store.assets.read()) == stored_assets
    matches = reopened_store.search(
        {
            1: SearchQuery(quality_level="poor"),
            2: SearchQuery("X", quality_level="good"),
        }
    )
    assert tuples(matches, "search_id", "id") == [(1, "a"), (2, "b")]


def test_exports_preserve_all_columns(spark, awkward_dir, warehouse):
    catalog.catalog_export(spark, awkward_dir, warehouse.root)
    statements = {
        "assets": catalog_sql.CATALOG_ASSET_UPSERT,
        "users": catalog_sql.CATALOG_USER_UPSERT,
        "grants": catalog_sql.CATALOG_GRANT_UPSERT,
        "metrics": catalog_sql.CATALOG_METRIC_REPLACE,
    }
    for name, statement in statements.items():
        for file_format in ("json", "csv"):
            export_path = f"exports/catalog_20250701_000000/{file_format}/{name}"
            assert_matches_sql(
                warehouse.table(export_path, file_format).read(), awkward_dir, statement
            )


def test_unsupported_export_format_raises_before_writing(spark, awkward_dir, tmp_path):
    with pytest.raises(ValueError, match="unsupported format 'parquet'"):
        catalog.catalog_export(
            spark, awkward_dir, str(tmp_path), formats=["json", "parquet"]
        )
    assert not list(tmp_path.iterdir())
