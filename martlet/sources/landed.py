"""Logical names, declared schemas and readers for the landing-zone source tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martlet.session import create_sized_session
from martlet.sources.files import Folder

SCHEMAS = {
    "orders": """
        o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,
        o_orderdate timestamp_ntz""",
    "lineitem": """
        l_orderkey bigint, l_partkey bigint, l_linenumber int, l_quantity double,
        l_extendedprice double, l_discount double, l_tax double, l_shipdate timestamp_ntz""",
    "raw_bars": """
        load_seq bigint, symbol string, bar_date date, open_price double, high_price double,
        low_price double, close_price double, volume bigint, adjusted_close double,
        data_fetched_at timestamp_ntz""",
    "price_ticks": "tick_id bigint, symbol string, ts timestamp_ntz, price double, volume bigint",
    "company_info": "fetch_seq bigint, symbol string, fetched_at timestamp_ntz, info string",
    "error_events": """
        event_id bigint, ts timestamp_ntz, error_type string, message string, severity string,
        category string, stack_trace string,
        context struct<
            user_id: string, session_id: string, request_id: string, component: string,
            operation: string, input_data: string, environment: string, version: string,
            metadata: string>""",
    "error_resolutions": """
        seq bigint, event_id bigint, resolution string, resolved_by string,
        resolved_at timestamp_ntz""",
    "alert_requests": """
        alert_id bigint, ts timestamp_ntz, alert_type string, severity string, title string,
        message string, metadata array<struct<name: string, value: string>>,
        recipients array<string>""",
    "check_results": """
        run_id bigint, run_ts timestamp_ntz, category string, check_name string, status string,
        success boolean, observed double, min_allowed double, max_allowed double, details string,
        error string""",
    "asset_writes": """
        seq bigint, id string, name string, description string, schema_name string,
        table_name string, classification string, owner string, steward string, created_at string,
        updated_at string, last_accessed string, quality_level string, quality_score double,
        column_specs string, tags string, business_glossary string, usage_statistics string,
        lineage string, compliance_info string, metadata string""",
    "access_writes": """
        seq bigint, kind string, id string, name string, email string, user_role string,
        department string, access_level string, created_at timestamp_ntz, last_login timestamp_ntz,
        permissions array<string>, user_id string, asset_id string, access_type string,
        granted_at timestamp_ntz, expires_at timestamp_ntz, granted_by string, purpose string,
        metadata string""",
    "metric_updates": """
        update_seq bigint, asset_id string, metric_name string, metric_value double,
        threshold double, status string, measured_at timestamp_ntz, metadata string""",
    "lineage_writes": """
        seq bigint, written_at timestamp_ntz, kind string, name string, object_type string,
        schema_name string, table_name string, description string, owner string,
        column_specs array<struct<name: string, type: string, description: string>>,
        tags array<string>, source_name string, target_name string, input_tables array<string>,
        output_tables array<string>, logic string, metadata string""",
    "model_files": "file_path string, sql_text string",
}


def source_schema(name: str) -> str:
    """Return the declared schema of source ``name`` as a DDL string."""
    if name not in SCHEMAS:
        raise ValueError(f"unknown source {name!r}; choose from {', '.join(SCHEMAS)}")
    return SCHEMAS[name]


def source_scan(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``<source_dir>/<name>.parquet``, a file or a directory, with its declared schema."""
    return spark.read.schema(source_schema(name)).parquet(
        f"{source_dir}/{name}.parquet"
    )


def create_session_for_sources(
    spark: SparkSession, source_dir: str, names: Sequence[str]
) -> SparkSession:
    """Create a session sized for the sources in ``names``. Missing sources count as empty."""
    folder = Folder(spark, source_dir)
    return create_sized_session(
        spark, sum(folder.size(f"{name}.parquet") for name in names)
    )


def read_source_stream(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    """Stream the Parquet files of source ``name`` as they arrive in ``landing_dir``."""
    return spark.readStream.schema(source_schema(name)).parquet(landing_dir)


def empty_source_df(spark: SparkSession, name: str) -> DataFrame:
    """Return an empty DataFrame with the schema of source ``name``."""
    return spark.read.schema(source_schema(name)).parquet()


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Conform ``df`` to the schema of source ``name``, filling missing columns with nulls."""
    return df.to(StructType.fromDDL(source_schema(name)))
