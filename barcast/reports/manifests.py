"""Upload manifests listing the parts, sizes and checksums of written payloads.

The fragments of a large document are never collected into one task. Each fragment's metadata is computed
in the task that reads it, and only that metadata, one row per million symbols, is sorted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    crc32,
    lit,
    max_by,
    min_by,
    octet_length,
    replace,
    substring_index,
    when,
)

from barcast.functions.checksums import combine_crc32
from barcast.functions.timeline import Timeline
from barcast.sinks.payloads import line_entry


def build_fragment_manifest(
    fragments: DataFrame, document_key: Sequence[str]
) -> DataFrame:
    """Build the metadata needed to upload each ``read_fragments`` row separately or resume an upload from it.

    Each row has a 1-based ``part``, path, ``start`` byte offset, bytes, crc32, symbols, first_symbol and
    last_symbol. ``fits`` is true when the fragment opens the JSON object if and only if it is first, closes
    it if and only if it is last, and starts after the previous part's last symbol.
    """
    text = col("text")
    parts = Timeline(tuple(document_key), "number")
    last_line = substring_index(substring_index(text, "\n", -2), "\n", 1)
    metadata = fragments.withColumns(
        {
            "bytes": octet_length(text).cast("bigint"),
            "crc32": crc32(text.cast("binary")),
            "symbols": (
                octet_length(text) - octet_length(replace(text, lit("\n")))
            ).cast("bigint"),
            "first_symbol": line_entry(substring_index(text, "\n", 1))["key"],
            "last_symbol": line_entry(last_line)["key"],
            "opens": text.startswith("{"),
            "closes": when(text.endswith("}}\n"), True).when(
                text.endswith("},\n"), False
            ),
        }
    ).drop("text")
    is_first = parts.position() == 1
    is_last = parts.position() == parts.length()
    first_symbol = col("first_symbol")
    last_symbol = col("last_symbol")
    is_sorted = (first_symbol <= last_symbol) & (
        is_first | (first_symbol > parts.shift("last_symbol", 1))
    )
    is_valid = (col("opens") == is_first) & (col("closes") == is_last) & is_sorted
    return metadata.select(
        *document_key,
        parts.position().alias("part"),
        "path",
        (F.sum("bytes").over(parts.so_far) - col("bytes")).alias("start"),
        *("bytes", "crc32", "symbols", "first_symbol", "last_symbol"),
        is_valid.eqNullSafe(True).alias("fits"),
    )


def compute_document_totals(
    manifest: DataFrame, document_key: Sequence[str]
) -> DataFrame:
    """Aggregate the manifest per document: symbols, first_symbol, last_symbol, bytes, combined crc32 and parts_fit.

    The results are independent of the fragment boundaries.
    """
    bytes_after = (
        F.sum("bytes").over(Timeline(tuple(document_key), "part").whole)
        - col("start")
        - col("bytes")
    )
    return (
        manifest.withColumn("bytes_after", bytes_after)
        .groupBy(*document_key)
        .agg(
            F.sum("symbols").alias("symbols"),
            min_by("first_symbol", "part").alias("first_symbol"),
            max_by("last_symbol", "part").alias("last_symbol"),
            F.sum("bytes").alias("bytes"),
            combine_crc32("crc32", "bytes_after").alias("crc32"),
            bool_and("fits").alias("parts_fit"),
        )
    )
