"""Parse company profiles from the provider's JSON documents."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from martlet.functions.json_text import json_integer, parse_json
from martlet.operators.keyed import latest_per_key

NOT_AVAILABLE = "N/A"

# Maps each profile field to the provider's JSON key.
PROVIDER_KEYS = {
    "name": "longName",
    "sector": "sector",
    "industry": "industry",
    "market_cap": "marketCap",
    "employees": "fullTimeEmployees",
    "website": "website",
    "description": "longBusinessSummary",
    "country": "country",
    "currency": "currency",
    "exchange": "exchange",
}
_INTEGER_FIELDS = ("market_cap", "employees")


def get_latest_profiles(company_info: DataFrame) -> DataFrame:
    """Return each symbol's profile from its latest fetch containing a well-formed JSON object.

    Missing strings default to ``N/A`` and missing numbers to 0; older fetches are not a fallback.
    """
    schema_fields = ",".join(f"`{key}`:string" for key in PROVIDER_KEYS.values())
    info_json = col("info")
    document = parse_json(info_json, f"struct<{schema_fields}>")
    profile_cols = [
        (
            coalesce(json_integer(info_json, key), lit(0)).alias(field)
            if field in _INTEGER_FIELDS
            else coalesce(f"document.{key}", lit(NOT_AVAILABLE)).alias(field)
        )
        for field, key in PROVIDER_KEYS.items()
    ]
    return (
        latest_per_key(
            company_info.filter(document.isNotNull()), ["symbol"], "fetch_seq"
        )
        .withColumn("document", document)
        .select("symbol", *profile_cols, "fetched_at")
    )
