"""Order mart jobs."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, trunc

from martlet.functions.times import timestamp_literal, run_stamp, to_utc
from martlet.operators import orders as models
from martlet.operators.quality.gates import (
    Check,
    FreshnessCheck,
    SuiteCheck,
    VolumeCheck,
    run_all_checks,
)
from martlet.operators.quality.rules import (
    AcceptedRange,
    AcceptedValues,
    ColumnExists,
    NotNull,
    Relationship,
    Rule,
    Unique,
)
from martlet.operators.quality.suites import Suite, evaluate_expectations
from martlet.plans import defaults
from martlet.plans.steps import QualityError, store_test_results
from martlet.session import bind_to_session
from martlet.sources.landed import create_session_for_sources, source_scan
from martlet.sources.scratch import checkpoint_table
from martlet.sources.warehouse import Warehouse
from martlet.stores.models import ORDER_MODELS, ModelStore

ORDER_SOURCES = ("orders", "lineitem")
ORDER_STATUSES = ("P", "O", "F")
FIRST_ORDER_DAY = date(1990, 1, 1)


def primary_key_rules(column: str) -> list[Rule]:
    return [ColumnExists(column), NotNull(column), Unique(column)]


FACT_EXPECTATIONS = (
    *primary_key_rules("order_key"),
    AcceptedValues("status_code", ORDER_STATUSES, name="in_set"),
    AcceptedRange("total_price", 0, 1_000_000, name="between"),
)

ORDER_CHECKS = (
    FreshnessCheck("stg_orders", "order_date", max_delay_hours=24),
    FreshnessCheck("fct_orders", "order_date", max_delay_hours=25),
    VolumeCheck("stg_orders"),
    VolumeCheck("fct_orders"),
    SuiteCheck("fct_orders", FACT_EXPECTATIONS),
)


def order_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage orders with business column names, decimal prices and timestamps cast to dates."""
    return models.stg_orders(source_scan(spark, source_dir, "orders"))


def order_line_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage line items with business column names and a hashed surrogate key."""
    return models.stg_line_items(source_scan(spark, source_dir, "lineitem"))


def order_item_discounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inner join line items to orders, adding customer, order date and decimal discount amount."""
    return models.order_items(*_load_staging_models(spark, source_dir))


def order_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the order fact table directly from the sources, without publishing it."""
    return models.fct_orders_from_lines(*_load_staging_models(spark, source_dir))


def order_mart_build(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    as_of: datetime = defaults.AS_OF,
    strict: bool = False,
) -> DataFrame:
    """Publish the five order models, run their data tests, and return the published fact table."""
    warehouse = Warehouse(
        create_session_for_sources(spark, source_dir, ORDER_SOURCES), target_dir
    )
    published_models = ModelStore(warehouse, spark).publish(
        list(ORDER_MODELS), source_dir, as_of
    )
    store_test_results(
        warehouse, "order_test", build_order_suites(published_models, as_of), strict
    )
    return bind_to_session(spark, published_models["fct_orders"])


def order_mart_tests(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    as_of: datetime = defaults.ORDER_TESTS_AS_OF,
    strict: bool = False,
) -> DataFrame:
    """Run the nine order mart data tests, and store the violations for follow-up.

    Uses the published fact table if it exists in the target; otherwise builds it from the sources.
    """
    tuned_spark = create_session_for_sources(spark, source_dir, ORDER_SOURCES)
    warehouse = Warehouse(tuned_spark, target_dir)
    orders_df, lines_df = _load_staging_models(tuned_spark, source_dir)
    model_store = ModelStore(warehouse)
    if model_store.has("fct_orders"):
        fact_df = model_store.read("fct_orders")
    else:
        fact_df = checkpoint_table(order_fact(tuned_spark, source_dir))
    tables = {
        "stg_orders": orders_df,
        "stg_line_items": lines_df,
        "fct_orders": fact_df,
    }
    suites = build_order_suites(tables, as_of)
    results_df = store_test_results(
        warehouse, "order_test", suites, strict, keep_violations=True
    )
    report_df = results_df.select(
        col("test").alias("test_name"), "severity", "failures", "status"
    )
    return bind_to_session(spark, report_df)


def order_expectation_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate the full fact table and all staged line items, and return per-rule statistics."""
    orders_df, lines_df = _load_staging_models(
        create_session_for_sources(spark, source_dir, ORDER_SOURCES), source_dir
    )
    results_df = evaluate_expectations(
        {
            "fct_orders": (
                models.fct_orders_from_lines(orders_df, lines_df),
                FACT_EXPECTATIONS,
            ),
            "stg_line_items": (lines_df, primary_key_rules("order_item_key")),
        }
    )
    return bind_to_session(spark, checkpoint_table(results_df))


def order_quality_run(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    as_of: datetime = defaults.ORDER_GATE_AS_OF,
    checks: Sequence[Check] = ORDER_CHECKS,
    fail_on_error: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Run freshness, volume and rule checks on the order tables, and save the results as JSON.

    Uses the published fact table if it exists in the target; otherwise builds it from the sources.
    """
    tuned_spark = create_session_for_sources(spark, source_dir, ORDER_SOURCES)
    warehouse = Warehouse(tuned_spark, target_dir)
    model_store = ModelStore(warehouse)
    builders = {"stg_orders": order_staging, "fct_orders": order_fact}

    @cache
    def load_table(name: str) -> DataFrame:
        return (
            model_store.read(name)
            if model_store.has(name)
            else builders[name](tuned_spark, source_dir)
        )

    results_df = run_all_checks(tuned_spark, load_table, checks, as_of, fail_on_error)
    saved_df = warehouse.save_report(results_df, f"order_quality/{run_stamp(as_of)}")
    if strict and saved_df.first().overall_status == "FAIL":
        raise QualityError("the order tables failed their quality gate")
    observed = col("observed").cast("long")
    report_df = saved_df.select(
        "category", "check_name", observed, "status", "overall_status"
    )
    return bind_to_session(spark, report_df)


def order_mart_late_line_merge(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    late_from: datetime = defaults.LATE_LINES_FROM,
) -> DataFrame:
    """Build the fact table from lines shipped before ``late_from``, then merge in the late lines.

    Writes to ``fct_orders_incremental``. A rerun never removes data from it, even if interrupted.
    """
    tuned_spark = create_session_for_sources(spark, source_dir, ORDER_SOURCES)
    orders_df = order_staging(tuned_spark, source_dir)
    lineitem_df = source_scan(tuned_spark, source_dir, "lineitem")
    is_late = col("l_shipdate") >= timestamp_literal(late_from)
    early_lines_df = models.stg_line_items(
        lineitem_df.filter(~is_late | isnull("l_shipdate"))
    )
    late_lines_df = models.stg_line_items(lineitem_df.filter(is_late))

    warehouse = Warehouse(tuned_spark, target_dir)
    merge_fact_batch(warehouse, orders_df, early_lines_df, "early")
    fact_df = bind_to_session(
        spark, merge_fact_batch(warehouse, orders_df, late_lines_df, "late")
    )
    return fact_df.withColumn("merge_action", models.merge_action("early")).drop(
        "batches"
    )


def merge_fact_batch(
    warehouse: Warehouse, orders: DataFrame, lines: DataFrame, batch_name: str
) -> DataFrame:
    """Merge a named batch of staged line items into the incremental fact table, and return it.

    Only the month partitions of the batch's orders are rewritten; an order's date must not change.
    """
    month_partition = coalesce(
        trunc("order_date", "month").cast("string"), lit("undated")
    )
    fact_table = warehouse.table(
        "fct_orders_incremental", part_of=month_partition, key=["order_key"]
    )
    fact_table.update(
        models.build_batch_fact(orders, lines, batch_name), models.merge_batch_fact
    )
    return fact_table.read()


def build_order_suites(
    tables: Mapping[str, DataFrame], as_of: datetime
) -> dict[str, Suite]:
    """Build the nine order mart data tests, grouped into one suite per table."""
    orders_df = tables["stg_orders"]
    rules_by_table = {
        "stg_orders": [
            Unique("order_key", name="orders_key_unique"),
            NotNull("order_key", name="orders_key_not_null"),
        ],
        "stg_line_items": [
            Relationship(
                "order_key", orders_df, "order_key", name="lineitem_has_order"
            ),
        ],
        "fct_orders": [
            Unique("order_key", name="fact_key_unique"),
            NotNull("order_key", name="fact_key_not_null"),
            Relationship(
                "order_key",
                orders_df,
                "order_key",
                name="fact_has_staged_order",
                severity="warn",
            ),
            AcceptedValues("status_code", ORDER_STATUSES, name="fact_status_accepted"),
            AcceptedRange("item_discount_amount", maximum=0, name="fact_discount_sign"),
            AcceptedRange(
                "order_date",
                FIRST_ORDER_DAY,
                to_utc(as_of).date(),
                name="fact_date_valid",
            ),
        ],
    }
    return {
        name: (tables[name], table_rules)
        for name, table_rules in rules_by_table.items()
    }


def _load_staging_models(
    spark: SparkSession, source_dir: str
) -> tuple[DataFrame, DataFrame]:
    return order_staging(spark, source_dir), order_line_staging(spark, source_dir)
