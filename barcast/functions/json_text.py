"""Strict JSON parsing. Spark's defaults are too permissive to detect malformed payloads."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    json_array_length,
    lit,
    schema_of_variant,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_strict(body: Column | str, schema: str) -> Column:
    """Parse ``body`` with ``schema``. Return null unless it is exactly one well-formed JSON value.

    ``from_json`` ignores trailing content after the first value. To detect it, the body is wrapped
    in an array twice, alone and followed by another element. Only a body without trailing content
    parses as a single element in both cases.
    """

    def wrapped_array_length(suffix: str) -> Column:
        return json_array_length(concat(lit("["), body, lit(suffix)))

    is_single_value = (wrapped_array_length("]") == 1) & (
        wrapped_array_length(",0]") == 2
    )
    return when(is_single_value, from_json(body, schema, _STRICT_JSON_OPTIONS))


def string_or_null(variant: Column) -> Column:
    """Return the value of a JSON string. Numbers and other types yield null instead of being cast."""
    return when(schema_of_variant(variant) == "STRING", variant.try_cast("string"))
