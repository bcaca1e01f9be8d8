"""Parse published JSON payloads back into rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    forall,
    get,
    inline,
    isnotnull,
    map_entries,
    sort_array,
    struct,
    transform,
    transform_values,
    try_variant_get,
    when,
)

from barcast.functions.dates import run_date
from barcast.functions.display import DISPLAY_FIELDS, parse_display_number
from barcast.functions.json_text import parse_json_strict, string_or_null
from barcast.operators.latest import latest_per_key
from barcast.sources.validation import Checks, filter_failing_rows, passes_checks

# Sort order for deduplicating a symbol across uploads. The latest is kept.
UPLOAD_ORDER = ("received_at", "upload_id")


def explode_upload_records(uploads: DataFrame) -> DataFrame:
    """Explode each valid upload into one row per JSON key."""
    valid_records = when(passes_checks(_checks()), col("records"))
    return (
        _with_records(uploads)
        .select("job_version", *UPLOAD_ORDER, inline(valid_records))
        .drop("key_no")
    )


def invalid_uploads(uploads: DataFrame) -> DataFrame:
    """Return uploads that are not a JSON object of complete records. All their symbols are rejected."""
    return filter_failing_rows(_with_records(uploads), _checks()).drop("records")


def published_forecasts(uploads: DataFrame) -> DataFrame:
    """Return the latest forecast per version, run date and symbol, as display strings and parsed numbers."""
    key_cols = ["job_version", "as_of", "symbol"]
    records_df = explode_upload_records(uploads).withColumn(
        "as_of", run_date("received_at")
    )
    return latest_per_key(records_df, key_cols, UPLOAD_ORDER).select(
        *key_cols,
        *DISPLAY_FIELDS,
        parse_display_number("pred").alias("predicted_price"),
        parse_display_number("expected_return").alias("predicted_return"),
        parse_display_number("confidence").alias("score"),
    )


def _with_records(uploads: DataFrame) -> DataFrame:
    """Parse the body into a ``records`` column. For duplicate keys, only the last is kept and validated."""

    def to_record(entry: Column, key_no: Column) -> Column:
        display_cols = [
            string_or_null(entry["value"][name]).alias(name) for name in DISPLAY_FIELDS
        ]
        return struct(
            entry["key"].alias("symbol"), key_no.alias("key_no"), *display_cols
        )

    def extract_fields(_: Column, value: Column) -> Column:
        return struct(
            *(
                try_variant_get(value, f"$.{name}", "variant").alias(name)
                for name in DISPLAY_FIELDS
            )
        )

    def is_last_occurrence(record: Column, index: Column) -> Column:
        return ~record["symbol"].eqNullSafe(get("records", index + 1)["symbol"])

    fields_ddl = ", ".join(f"{name}: variant" for name in DISPLAY_FIELDS)
    # The slower fallback parse also accepts non-object values, which a duplicate key may override.
    payload = coalesce(
        parse_json_strict("body", f"map<string, struct<{fields_ddl}>>"),
        transform_values(
            parse_json_strict("body", "map<string, variant>"), extract_fields
        ),
    )
    records = sort_array(transform(map_entries(payload), to_record))
    # Exploding a single-element array stops Spark from inlining the parse into every downstream filter check.
    parsed_df = uploads.withColumn("records", explode(array(records)))
    return parsed_df.withColumn("records", F.filter("records", is_last_occurrence))


def _checks() -> Checks:
    required_field_checks = {
        f"missing_{name}": forall(col("records")[name], isnotnull)
        for name in DISPLAY_FIELDS
    }
    return {"malformed": isnotnull("records"), **required_field_checks}
