"""Parse downloaded CSV text, stored as one row per file.

Column order varies between files, which Spark's CSV reader does not support. Each file's header
is therefore parsed once, and fields are extracted by the column positions found there.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    get,
    isnotnull,
    least,
    lit,
    posexplode,
    size,
    split,
    transform,
    when,
)

from barcast.functions.dates import parse_iso_date
from barcast.operators.latest import latest_per_key
from barcast.sources.prices import BAR_KEY, BAR_VALUES, value_checks
from barcast.sources.validation import Checks, filter_failing_rows, passes_checks

# Maps each bar column to its header name, validation regex and data type.
FIELD_SPECS = {
    "open_px": ("Open", r"\A[0-9]+(\.[0-9]+)?\z", "double"),
    "close_px": ("Close", r"\A[0-9]+(\.[0-9]+)?\z", "double"),
    "volume": ("Volume", r"\A[0-9]{1,18}\z", "bigint"),
}
# Matches the start of the second and third lines of a two-level header.
SUBHEADER_PATTERN = r"\A(Ticker|Date),"


def clean_file_bars(files: DataFrame) -> DataFrame:
    """Deduplicate valid lines by ticker and date, keeping the last one from the most recently fetched file."""
    order_by = ["fetched_at", "file_id", "line_no"]
    lines = (
        _parse_lines(files)
        .filter(passes_checks(_checks()))
        .select(*BAR_KEY, *BAR_VALUES, *order_by)
    )
    return latest_per_key(lines, BAR_KEY, order_by).select(
        *BAR_KEY, *BAR_VALUES, "file_id", "fetched_at"
    )


def invalid_file_lines(files: DataFrame) -> DataFrame:
    """Return the invalid data lines, plus the first line of each unusable file."""
    line, line_no = col("line"), col("line_no")
    is_header_or_blank = (
        (line_no == 1) | (line == "") | ((line_no <= 3) & line.rlike(SUBHEADER_PATTERN))
    )
    candidate_lines = _parse_lines(files).filter(~col("usable") | ~is_header_or_blank)
    return filter_failing_rows(candidate_lines, _checks()).select(
        "file_id", "ticker", "fetched_at", "line_no", "line", "reason"
    )


def _parse_lines(files: DataFrame) -> DataFrame:
    lines, header = col("lines"), col("header")
    positions = {
        f"{column}_at": array_position(header, name).cast("int") - 1
        for column, (name, _, _) in FIELD_SPECS.items()
    }
    with_header = (
        files.withColumn("lines", split(coalesce("body", lit("")), r"\r?\n"))
        .withColumn("header", split(get(lines, 0), ","))
        .withColumns(
            {
                **positions,
                "width": size(header),
                "usable": least(*positions.values()) >= 0,
            }
        )
    )
    lines_to_parse = when(col("usable"), lines).otherwise(F.slice(lines, 1, 1))
    # Split before exploding, or Spark would split a line again for every check on its fields.
    split_lines = transform(lines_to_parse, lambda line: split(line, ","))
    return (
        with_header.select("*", posexplode(split_lines).alias("line_index", "fields"))
        .withColumns(
            {"line_no": col("line_index") + 1, "line": array_join("fields", ",")}
        )
        .withColumns({column: _parse_field(column) for column in FIELD_SPECS})
        .withColumn("bar_date", parse_iso_date(get("fields", 0).substr(1, 10)))
    )


def _parse_field(column: str) -> Column:
    _, pattern, data_type = FIELD_SPECS[column]
    raw_value = get("fields", col(f"{column}_at"))
    return when(raw_value.rlike(pattern), raw_value.try_cast(data_type))


def _checks() -> Checks:
    return {
        "unusable_file": col("usable"),
        "field_count": size("fields") == col("width"),
        "bad_date": isnotnull("bar_date"),
        **value_checks(),
    }
