import json
import re
import shutil
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from martlet.__main__ import main
from martlet.operators.quality.rules import NotNull
from martlet.plans import orders, orders_sql
from martlet.plans.registry import discover_jobs
from martlet.plans.daily_build import warehouse_catalog_update, warehouse_daily_build
from martlet.plans.steps import QualityError, store_test_results
from martlet.sources.warehouse import Warehouse
from martlet.stores.catalog import CatalogStore
from martlet.stores.lineage import LineageStore
from martlet.stores.models import MODELS, PRICE_MODELS, ModelStore
from tests.awkward_tables import NOW
from tests.helpers import (
    assert_matches_sql,
    index_by_key,
    make_df,
    write_source_tables,
    physical_plan,
    settings,
    stop_at_commit,
    tuples,
    written_plans,
)


def test_fact_totals_are_exact_to_the_cent(spark, data_dir):
    fact_df = orders.order_fact(spark, str(data_dir / "sf0.001"))
    totals_df = fact_df.agg(
        count("*"), F.sum("gross_item_sales_amount"), F.sum("item_discount_amount")
    )
    assert tuples(totals_df) == [
        (1_473, Decimal("317364757.31"), Decimal("-16093917.49"))
    ]


def test_fact_plan_prunes_lineitem_columns_and_skips_key_hashing(spark, sample_dir):
    plan = physical_plan(orders.order_fact(spark, sample_dir))
    assert "struct<l_orderkey:bigint,l_extendedprice:double,l_discount:double>" in plan
    assert "md5" not in plan


def test_interrupted_rebuild_preserves_previous_fact_table(
    spark, awkward_dir, empty_dir, warehouse
):
    original_rows = tuples(orders.order_mart_build(spark, awkward_dir, warehouse.root))
    assert spark.sql("SELECT count(*) FROM stg_orders").first()[0] == 60
    with stop_at_commit("fct_orders"):
        orders.order_mart_build(spark, empty_dir, warehouse.root)
    assert tuples(warehouse.table("fct_orders").read()) == original_rows
    assert (
        tuples(orders.order_mart_build(spark, awkward_dir, warehouse.root))
        == original_rows
    )


def test_daily_build_recovers_from_interruption_then_raises_on_quality_failures(
    spark, awkward_dir, warehouse
):
    with stop_at_commit("int_order_items", committed=True):
        warehouse_daily_build(spark, awkward_dir, warehouse.root)
    with pytest.raises(QualityError, match="lineitem_has_order"):
        warehouse_daily_build(
            spark, awkward_dir, warehouse.root, layers={"prices": "table"}, strict=True
        )
    assert_matches_sql(
        warehouse.table("fct_orders").read(), awkward_dir, orders_sql.ORDER_FACT
    )
    assert warehouse.table("fct_price_performance").exists()
    assert not warehouse.table("stg_orders").exists()
    assert warehouse.table("data_test_results").read().count() == 25


def test_violations_are_persisted_for_every_failed_test(spark, awkward_dir, warehouse):
    results = index_by_key(
        orders.order_mart_tests(spark, awkward_dir, warehouse.root), "test_name"
    )
    violations = warehouse.table("order_test_violations").read().collect()
    assert {row.test for row in violations} == {
        name for name in results if results[name].failures
    }
    date_violations = [
        json.loads(row.violation) for row in violations if row.test == "fact_date_valid"
    ]
    assert len(date_violations) == results["fact_date_valid"].failures
    assert {order["order_date"] for order in date_violations} == {
        "1989-12-31",
        "2001-08-01",
    }


def test_warning_does_not_fail_strict_run(spark, warehouse):
    suites = {
        "t": (make_df(spark, "a int", [(None,)]), [NotNull("a", severity="warn")])
    }
    assert (
        store_test_results(warehouse, "t", suites, strict=True).first().status == "warn"
    )


def test_late_batches_merge_incrementally_and_idempotently(
    spark, awkward_dir, warehouse
):
    orders_df = orders.order_staging(spark, awkward_dir)
    lines_df = orders.order_line_staging(spark, awkward_dir)
    batches = {
        "low": lines_df.filter("part_key < 200"),
        "high": lines_df.filter("part_key >= 200"),
    }
    for batch_id in ("low", "low", "high", "low"):
        fact_df = orders.merge_fact_batch(
            warehouse, orders_df, batches[batch_id], batch_id
        )
    assert_matches_sql(fact_df, awkward_dir, orders_sql.ORDER_FACT)


def test_interrupted_late_merge_rerun_preserves_complete_fact_table(
    spark, awkward_dir, warehouse
):
    orders.order_mart_late_line_merge(spark, awkward_dir, warehouse.root)
    with stop_at_commit("fct_orders_incremental", committed=True):
        orders.order_mart_late_line_merge(spark, awkward_dir, warehouse.root)
    fact_df = warehouse.table("fct_orders_incremental").read()
    assert_matches_sql(fact_df, awkward_dir, orders_sql.ORDER_FACT)
    assert not warehouse.table("fct_orders").exists()


def test_view_materialization_replaces_table_and_new_session_reads_all_models(
    spark, awkward_dir, empty_dir, warehouse
):
    ModelStore(warehouse).publish(
        list(PRICE_MODELS), empty_dir, NOW, {"prices": "table"}
    )
    row_counts_df = warehouse_daily_build(spark, awkward_dir, warehouse.root)
    assert not warehouse.table("fct_price_performance").exists()

    new_session = spark.newSession()
    model_names = ModelStore(Warehouse(new_session, warehouse.root)).attach()
    actual_counts = sorted(
        (name, new_session.table(name).count()) for name in model_names
    )
    assert actual_counts == tuples(row_counts_df, "model", "row_count")
    with pytest.raises(ValueError, match="view"):
        warehouse_daily_build(spark, awkward_dir, layers={"marts": "ephemeral"})


def test_catalog_update_is_idempotent_and_preserves_other_entries(
    spark, awkward_dir, warehouse
):
    catalog = CatalogStore(warehouse)
    lineage = LineageStore(warehouse)
    catalog.write_assets(
        make_df(spark, "asset_writes", [{"seq": 1, "id": "own", "name": "own"}])
    )
    lineage.write_nodes(
        make_df(spark, "lineage_writes", [{"seq": 1, "kind": "node", "name": "own"}])
    )
    for _ in range(2):
        warehouse_catalog_update(spark, awkward_dir, warehouse.root)

    assert set(index_by_key(catalog.assets.read(), "id")) == {"own", *MODELS}
    assert catalog.metrics.read().count() == 2 * len(MODELS)
    non_model_nodes = {"own", "orders", "lineitem", "raw_bars"}
    assert set(index_by_key(lineage.nodes.read(), "name")) == {
        *non_model_nodes,
        *MODELS,
    }
    expected_edges = sorted(
        (upstream, name) for name, model in MODELS.items() for upstream in model.reads
    )
    assert tuples(lineage.edges.read(), "source_name", "target_name") == expected_edges


def test_failed_quality_gate_saves_results_before_raising(spark, sample_dir, warehouse):
    with pytest.raises(QualityError):
        orders.order_quality_run(spark, sample_dir, warehouse.root, strict=True)
    report_df = warehouse.report("order_quality/20010802_013000")
    assert (
        tuples(report_df, "run_ts", "overall_status")
        == [(datetime(2001, 8, 2, 1, 30), "FAIL")] * 5
    )


def test_quality_gate_checks_published_fact_and_handles_missing_source(
    spark, sample_dir, warehouse, tmp_path
):
    shutil.copy(f"{sample_dir}/orders.parquet", tmp_path)

    def run_volume_checks():
        results_df = orders.order_quality_run(spark, str(tmp_path), warehouse.root)
        return tuples(
            results_df.filter("category = 'volume'"), "check_name", "observed", "status"
        )

    assert run_volume_checks() == [
        ("fct_orders", None, "ERROR"),
        ("stg_orders", 15_000, "PASS"),
    ]
    warehouse.table("fct_orders").replace(orders.order_fact(spark, sample_dir).limit(7))
    assert run_volume_checks() == [
        ("fct_orders", 7, "FAIL"),
        ("stg_orders", 15_000, "PASS"),
    ]


def test_cli_exit_code_reflects_quality_gate_status(
    spark, sample_dir, warehouse, monkeypatch
):
    monkeypatch.setattr("martlet.__main__.build_session", lambda name: spark)
    argv = ["order_quality_run", "--source", sample_dir, "--target", warehouse.root]
    assert main(argv) == 1
    assert main([*argv, "--as-of", "2001-08-01T12:00"]) == 0
    assert warehouse.table("results/order_quality_run").read().count() == 5


@pytest.mark.parametrize(
    "job",
    [
        "order_mart_build",
        "order_mart_tests",
        "warehouse_catalog_update",
        "warehouse_daily_build",
    ],
)
def test_value_rules_are_aggregated_separately_without_joins(spark, tmp_path, job):
    source_dir = write_source_tables(
        tmp_path, orders=[{"o_orderkey": 1}], lineitem=[{"l_orderkey": 1}]
    )
    with written_plans() as plans:
        discover_jobs()[job](spark, source_dir)
    plan = next(plan for plan in plans if "orders_key_unique" in plan)
    assert len(re.findall(r"Keys: \[\]\nFunctions .*partial_sum\(row_count", plan)) >= 5
    assert "Join" not in plan


@pytest.mark.parametrize(
    "job",
    [
        "order_expectation_suite",
        "order_mart_build",
        "order_mart_late_line_merge",
        "order_mart_tests",
        "order_quality_run",
        "warehouse_catalog_update",
        "warehouse_daily_build",
    ],
)
def test_shuffle_partition_count_scales_with_source_size(spark, tmp_path, job):
    keys, max_partition_bytes = range(20_000), 16_384
    source_dir = write_source_tables(
        tmp_path,
        orders=[{"o_orderkey": key} for key in keys],
        lineitem=[{"l_orderkey": key} for key in keys],
    )
    source_bytes = sum(
        (tmp_path / f"{name}.parquet").stat().st_size for name in ("orders", "lineitem")
    )
    with settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(max_partition_bytes)}
    ):
        with written_plans() as plans:
            result_df = discover_jobs()[job](spark, source_dir)

    shuffle_pattern = (
        r"hashpartitioning\((?:order_key|order_item_key|bad_value)#\w+, (\d+)\)"
    )
    partition_counts = re.findall(
        shuffle_pattern, "\n".join([*plans, physical_plan(result_df)])
    )
    assert min(map(int, partition_counts)) >= source_bytes / max_partition_bytes
    assert source_bytes / max_partition_bytes > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    assert result_df.sparkSession is spark


@pytest.mark.parametrize("job", [warehouse_catalog_update, warehouse_daily_build])
def test_built_models_are_queryable_from_caller_session(spark, empty_dir, job):
    caller_session = spark.newSession()
    job(caller_session, empty_dir)
    assert {
        name: caller_session.table(name).count() for name in MODELS
    } == dict.fromkeys(MODELS, 0)
