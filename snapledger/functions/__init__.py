"""Column expressions shared by the catalogue's tables.

Every function here returns a ``pyspark.sql.Column`` built from built-in
Spark functions, so it stays inside whole-stage code generation.
"""

from snapledger.functions.casts import (
    epoch_seconds_to_timestamp,
    safe_bigint,
    safe_boolean,
    safe_decimal,
    safe_ymd_date,
)
from snapledger.functions.json_fields import json_integer_text, json_loose_text, json_scalar_text, json_string_array
from snapledger.functions.keys import composite_key, provider_of
from snapledger.functions.pricing import (
    blended_price,
    change_type,
    is_free_pricing,
    is_variable_pricing,
    percent_change,
    per_million,
)

__all__ = [
    "blended_price",
    "change_type",
    "composite_key",
    "epoch_seconds_to_timestamp",
    "is_free_pricing",
    "is_variable_pricing",
    "json_integer_text",
    "json_loose_text",
    "json_scalar_text",
    "json_string_array",
    "percent_change",
    "per_million",
    "provider_of",
    "safe_bigint",
    "safe_boolean",
    "safe_decimal",
    "safe_ymd_date",
]
