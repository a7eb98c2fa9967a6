"""Jobs for the daily warehouse build and for registering its models in the catalog."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, count_distinct, inline, lit, struct

from martlet.operators.catalog import registration
from martlet.operators.keyed import union_all
from martlet.operators.lineage.models import build_model_graph
from martlet.plans import defaults
from martlet.plans.orders import ORDER_SOURCES, build_order_suites
from martlet.plans.prices import build_price_suites
from martlet.plans.steps import store_test_results
from martlet.session import bind_to_session, run_concurrently
from martlet.sources.landed import create_session_for_sources
from martlet.sources.scratch import checkpoint_table
from martlet.sources.warehouse import Warehouse
from martlet.stores.catalog import CatalogStore
from martlet.stores.lineage import LineageStore
from martlet.stores.models import LAYERS, MODELS, ORDER_MODELS, PRICE_MODELS, ModelStore

SOURCES = (*ORDER_SOURCES, "raw_bars", "company_info")


def warehouse_daily_build(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    as_of: datetime = defaults.AS_OF,
    layers: Mapping[str, str] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Publish all seven models, run all 25 data tests, and return row and key counts per model.

    ``layers`` overrides the materialization (``view`` or ``table``) per layer. Test failures do
    not block any model from being published.
    """
    warehouse = Warehouse(
        create_session_for_sources(spark, source_dir, SOURCES), target_dir
    )
    materializations = {**LAYERS, **(layers or {})}
    order_models, price_models = _build_and_test(
        spark, warehouse, source_dir, as_of, materializations, strict
    )
    model_counts = union_all(
        df.agg(
            lit(name).alias("model"),
            lit(materializations[MODELS[name].layer]).alias("materialization"),
            count("*").alias("row_count"),
            count_distinct(key).alias("key_count"),
        )
        for key, published_models in (
            ("order_key", order_models),
            ("symbol", price_models),
        )
        for name, df in published_models.items()
    )
    return bind_to_session(spark, checkpoint_table(model_counts))


def warehouse_catalog_update(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    as_of: datetime = defaults.AS_OF,
) -> DataFrame:
    """Register every published model in the catalog, with its columns, lineage and quality metrics.

    The daily build runs first if a model is missing. Returns the catalog's entry for each column.
    """
    warehouse = Warehouse(spark, target_dir)
    # Only the models scale with the source data; the catalog keeps the caller's partition count.
    model_warehouse = Warehouse(
        create_session_for_sources(spark, source_dir, SOURCES), warehouse.root
    )
    model_store = ModelStore(model_warehouse)
    catalog_store = CatalogStore(warehouse)
    if not all(map(model_store.has, MODELS)):
        _build_and_test(spark, model_warehouse, source_dir, as_of, LAYERS, strict=False)
    profiles = checkpoint_table(
        union_all(
            registration.profile_table(name, model_store.read(name), model.key)
            for name, model in MODELS.items()
        )
    )
    run_concurrently(
        spark,
        lambda: catalog_store.assets.put(
            registration.profiles_to_assets(profiles, as_of)
        ),
        lambda: catalog_store.metrics.put(
            registration.profiles_to_metrics(profiles, as_of)
        ),
        lambda: LineageStore(warehouse).add_models(
            build_model_graph(_declared_models_df(spark), as_of)
        ),
    )
    return registration.list_asset_columns(catalog_store.read(), list(MODELS))


def _build_and_test(
    sql_session: SparkSession,
    warehouse: Warehouse,
    source_dir: str,
    as_of: datetime,
    layers: Mapping[str, str],
    strict: bool,
) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Publish the order and price models, store their test results, and return the models."""
    model_store = ModelStore(warehouse, sql_session)
    order_models, price_models = run_concurrently(
        warehouse.spark,
        lambda: model_store.publish(list(ORDER_MODELS), source_dir, as_of, layers),
        lambda: model_store.publish(list(PRICE_MODELS), source_dir, as_of, layers),
    )
    suites = build_order_suites(order_models, as_of) | build_price_suites(
        warehouse.spark, source_dir
    )
    store_test_results(warehouse, "data_test", suites, strict)
    return order_models, price_models


def _declared_models_df(spark: SparkSession) -> DataFrame:
    """Return ``MODELS`` in the schema of scanned model files, with the build call as ``sql_text``."""
    model_structs = [
        struct(
            lit(model.build.__module__).alias("file_path"),
            lit(f"{model.build.__name__}({', '.join(model.reads)})").alias("sql_text"),
            lit(name).alias("model_name"),
            lit(model.layer).alias("model_type"),
            lit(list(model.reads)).alias("dependencies"),
        )
        for name, model in MODELS.items()
    ]
    return spark.range(1, numPartitions=1).select(inline(array(*model_structs)))
