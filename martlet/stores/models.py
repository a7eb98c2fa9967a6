"""Defines the warehouse's seven models and materializes them as tables or views."""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from martlet.operators import orders
from martlet.operators.prices.performance import fct_price_performance
from martlet.operators.prices.staging import stg_prices
from martlet.session import bind_to_session
from martlet.sources.landed import source_scan
from martlet.sources.warehouse import Warehouse


class Model(NamedTuple):
    """A model definition. ``build`` takes the inputs in ``reads``, plus ``as_of`` if ``stamped``."""

    layer: str
    reads: Sequence[str]
    build: Callable[..., DataFrame]
    key: Sequence[str]
    stamped: bool = False


_ORDER = ["order_key"]
_ITEM = ["order_item_key"]
_BAR = ["symbol", "trading_date"]

# Models are listed in dependency order.
ORDER_MODELS = {
    "stg_orders": Model("staging", ["orders"], orders.stg_orders, _ORDER),
    "stg_line_items": Model("staging", ["lineitem"], orders.stg_line_items, _ITEM),
    "int_order_items": Model(
        "intermediate", ["stg_orders", "stg_line_items"], orders.order_items, _ITEM
    ),
    "int_order_items_summary": Model(
        "intermediate", ["int_order_items"], orders.order_items_summary, _ORDER
    ),
    "fct_orders": Model(
        "marts", ["stg_orders", "int_order_items_summary"], orders.fct_orders, _ORDER
    ),
}
PRICE_MODELS = {
    "stg_prices": Model("prices", ["raw_bars"], stg_prices, _BAR, stamped=True),
    "fct_price_performance": Model(
        "prices", ["stg_prices"], fct_price_performance, _BAR
    ),
}
MODELS = ORDER_MODELS | PRICE_MODELS

# Default materialization for each layer.
LAYERS = {
    "staging": "view",
    "intermediate": "table",
    "marts": "table",
    "prices": "view",
}


class ModelStore:
    """Publishes models as tables (stored rows) or views (stored definitions).

    Publishing a model in one form replaces the other. Models are registered as temp views in
    ``sql_session``, which defaults to the warehouse's session.
    """

    def __init__(
        self, warehouse: Warehouse, sql_session: SparkSession | None = None
    ) -> None:
        self._warehouse = warehouse
        self._sql_session = sql_session or warehouse.spark

    def publish(
        self,
        model_names: Sequence[str],
        source_dir: str,
        as_of: datetime,
        materializations: Mapping[str, str] = LAYERS,
    ) -> dict[str, DataFrame]:
        """Build and publish ``model_names`` in order, each from its published upstream models.

        Each model is also registered as a temp view so that SQL can query it by name.
        """
        if not set(materializations.values()) <= {"view", "table"}:
            raise ValueError(
                f"a model is published as 'view' or 'table', not as in {materializations}"
            )
        published: dict[str, DataFrame] = {}
        for name in model_names:
            df = self._build(name, source_dir, as_of, published)
            table = self._warehouse.table(name)
            if materializations[MODELS[name].layer] == "table":
                df = table.replace(df)
            else:
                table.replace_by_view(
                    {"source_dir": str(source_dir), "as_of": as_of.isoformat()}
                )
            bind_to_session(self._sql_session, df).createOrReplaceTempView(name)
            published[name] = df
        return published

    def has(self, name: str) -> bool:
        table = self._warehouse.table(name)
        return table.exists() or table.view() is not None

    def read(self, name: str) -> DataFrame:
        """Read the model as last published. A view is recomputed from its current inputs."""
        table = self._warehouse.table(name)
        if (view := table.view()) is None:
            return table.read()
        return self._build(
            name, view["source_dir"], datetime.fromisoformat(view["as_of"]), {}
        )

    def attach(self) -> dict[str, DataFrame]:
        """Register all published models as temp views and return them by name."""
        published = {name: self.read(name) for name in MODELS if self.has(name)}
        for name, df in published.items():
            bind_to_session(self._sql_session, df).createOrReplaceTempView(name)
        return published

    def _build(
        self,
        name: str,
        source_dir: str,
        as_of: datetime,
        built_models: Mapping[str, DataFrame],
    ) -> DataFrame:
        def load_input(input_name: str) -> DataFrame:
            if input_name not in MODELS:
                return source_scan(self._warehouse.spark, source_dir, input_name)
            return (
                built_models[input_name]
                if input_name in built_models
                else self.read(input_name)
            )

        model = MODELS[name]
        return model.build(
            *map(load_input, model.reads), *([as_of] if model.stamped else [])
        )
