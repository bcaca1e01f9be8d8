"""Write pages as WARC files, and read arbitrary WARC files back as complete captures.

A crawler stores one fetch as several records that reference each other through WARC-Concurrent-To.
They need not be adjacent or even in the same file, so captures are assembled by joining on record IDs.
"""

import datetime as dt
import io
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_prepend,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    isnotnull,
    isnull,
    lit,
    md5,
    min_by,
    octet_length,
    sha2,
    struct,
    to_json,
    transform,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barcast import files
from barcast.llm.arrays import BATCH_BYTES
from barcast.llm.frames import (
    fits_broadcast,
    salted_join,
    store,
    text_bytes,
    with_group_min,
)
from barcast.llm.storage import new_file, open_stream
from barcast.llm.warc_records import (
    RECORD_SCHEMA,
    MultiMemberGzipReader,
    serialize_capture,
    parse_records,
)
from barcast.sinks.parquet import write_table

# Main records hold the fetched content; companion records describe the fetch.
MAIN_TYPES = ("response", "revisit", "resource")
COMPANION_TYPES = ("request", "metadata")
ARCHIVE_BYTES = 1 << 30
ROWS_AT_ONCE = 512


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: dt.datetime,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
    compression_level: int = 3,
) -> DataFrame:
    """Write one capture per row of ``pages`` (page_id, url, html) to a new ``folder`` and return the file manifest.

    The payload is the UTF-8 encoded html, or empty if it is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the smallest page_id (nulls last) gets the response record
    and the others get revisit records that refer to it. A null url becomes 'about:blank', and characters
    not allowed in a URI are percent-encoded.

    Record IDs are derived from the row, so duplicate rows produce the same capture and a retried task
    writes the same records. ``captured_at`` is in UTC. Other columns are ignored. A page is never split
    across records, whatever its size, and empty input produces no records.
    """
    folder = files.create_new_directory(pages.sparkSession, folder)
    rows = pages.select(
        col("page_id").cast("bigint"),
        text_bytes("url").alias("url"),
        text_bytes("html").alias("payload"),
    )
    rows = rows.withColumn("digest", unhex(sha2("payload", 256)))
    rows = rows.withColumn(
        "key", unhex(md5(to_json(struct("page_id", "url", "digest"))))
    )
    revisits = _find_revisits(rows.where(octet_length("payload") >= min_revisit_bytes))
    write = partial(
        _write_files,
        folder,
        f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
        archive_bytes,
        compression_level,
    )
    manifest = rows.join(revisits, "key", "left").mapInArrow(
        write, "file string, captures bigint, bytes bigint"
    )
    return write_table(manifest, f"{folder}/manifest")


def read_records(
    spark: SparkSession, path: str, keep_payloads: bool = True
) -> DataFrame:
    """Read all records from the ``.warc`` and ``.warc.gz`` files under ``path``, streaming one file at a time.

    The payload is the record block without any HTTP headers. Its size and SHA-1 are computed even when
    ``keep_payloads`` is false; revisit records use their declared digest. Corrupt data produces a row of
    type 'damaged' with an ``error``, and reading resumes at the next record that can be found.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    read = partial(
        _read_files, to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA)), keep_payloads
    )
    return reader.load(path).select("path").mapInArrow(read, RECORD_SCHEMA)


def assemble_captures(records: DataFrame) -> DataFrame:
    """Group records into one row per capture, with capture_id, ``response``, ``requests`` and ``metadata``.

    The response may also be a revisit or resource record, and its record ID becomes the capture_id. A
    companion record is assigned to the response that it references or is referenced by, directly or
    transitively. If there are several, the closest is used, with ties broken by smallest ID. A companion
    with no linked response becomes its own capture with a null response. Duplicate records are removed
    and other record types are dropped.

    Heavy skew in the referenced IDs is supported, but the records of one capture must fit in a single row.
    ``records`` is scanned several times, so it should be materialized.
    """
    type_col = col("record_type")
    main_records = records.where(type_col.isin(*MAIN_TYPES))
    companions = records.where(type_col.isin(*COMPANION_TYPES))
    # Deduplicate map-side, so that duplicates never accumulate in a single capture's arrays.
    companions = companions.dropDuplicates(["record_id"])
    linked_companions = companions.join(
        _resolve_capture_ids(main_records, companions), "record_id", "left"
    )
    capture_records = main_records.unionByName(
        linked_companions, allowMissingColumns=True
    )
    record = struct(*records.columns)

    def collect_records(record_type: str) -> Column:
        return array_sort(
            collect_list(when(type_col == record_type, record)), _compare_record_ids
        )

    return capture_records.groupBy(
        coalesce("capture_id", "record_id").alias("capture_id")
    ).agg(
        min_by(
            record, when(type_col.isin(*MAIN_TYPES), coalesce("file", lit("")))
        ).alias("response"),
        collect_records("request").alias("requests"),
        collect_records("metadata").alias("metadata"),
    )


def build_page_index(captures: DataFrame) -> DataFrame:
    """Flatten each capture that has a response into one row, resolving revisits to their original captures.

    page_id comes from the metadata records. For a revisit, payload_bytes and refers_to are the original's
    payload size and page_id; both are null if the original is not in ``captures``.
    """
    page_ids = transform(
        "metadata", lambda record: record["fields"]["page-id"].try_cast("bigint")
    )
    response_fields = ("target_uri", "payload_bytes", "payload_digest", "record_type")
    flattened = captures.where(isnotnull("response")).select(
        "capture_id",
        array_min(page_ids).alias("page_id"),
        *[col("response")[name].alias(name) for name in response_fields],
        when(col("response.record_type") == "revisit", col("response.refers_to")).alias(
            "original_id"
        ),
    )
    flattened = store(flattened, "captures")
    originals = flattened.selectExpr(
        "capture_id AS original_id", "page_id AS refers_to", "payload_bytes"
    )
    revisits = flattened.where("original_id IS NOT NULL").drop("payload_bytes")
    revisits = salted_join(revisits, originals, "original_id", salt_by="capture_id")
    resolved = flattened.where("original_id IS NULL").unionByName(
        revisits, allowMissingColumns=True
    )
    return resolved.select("page_id", *response_fields[1:], "refers_to", "target_uri")


def _find_revisits(rows: DataFrame) -> DataFrame:
    """Return the key and original page of each duplicate payload, broadcast if small enough to avoid a shuffle."""
    page = struct(isnull("page_id").alias("unnamed"), "page_id", "key", "url")
    ranked = with_group_min(
        store(rows.select("digest", page.alias("page")), "payloads"),
        "digest",
        "page",
        "original",
    )
    revisits = (
        ranked.where("page.key != original.key")
        .select("page.key", "original")
        .distinct()
    )
    revisits = store(revisits, "revisits")
    return (
        broadcast(revisits)
        if fits_broadcast(revisits, octet_length("original.url") + 64)
        else revisits
    )


def _resolve_capture_ids(main_records: DataFrame, companions: DataFrame) -> DataFrame:
    """Return the record_id and capture_id of each companion linked to a response, following one hop per iteration."""
    link_cols = ["record_id", "concurrent_to"]
    frontier = main_records.select(*link_cols, col("record_id").alias("capture_id"))
    unmatched = companions.select(*link_cols)
    results = []
    join_key = explode(
        array_prepend(coalesce("concurrent_to", array()), col("record_id"))
    )
    while True:
        # A match on a record's own ID takes precedence over a reference to that ID from another record.
        candidate = struct(
            (col("name") != col("record_id")).alias("mentioned"), "capture_id"
        )
        best_by_id = (
            frontier.withColumn("name", join_key)
            .groupBy("name")
            .agg(F.min(candidate).alias("claim"))
        )
        joined = salted_join(
            unmatched.withColumn("name", join_key),
            best_by_id,
            "name",
            salt_by="record_id",
        )
        assigned = store(
            joined.groupBy(*link_cols).agg(
                F.min("claim")["capture_id"].alias("capture_id")
            ),
            "companions",
        )
        frontier = assigned.where("capture_id IS NOT NULL")
        unmatched = assigned.where("capture_id IS NULL").select(*link_cols)
        results.append(frontier.select("record_id", "capture_id"))
        if unmatched.isEmpty() or frontier.isEmpty():
            return reduce(DataFrame.union, results)


def _compare_record_ids(one: Column, other: Column) -> Column:
    return (
        when(one.record_id < other.record_id, -1)
        .when(one.record_id > other.record_id, 1)
        .otherwise(0)
    )


def _write_files(
    folder: str,
    date: str,
    archive_bytes: int,
    level: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch.slice(start, ROWS_AT_ONCE)
        for batch in batches
        for start in range(0, len(batch), ROWS_AT_ONCE)
    )
    pages = (page for chunk in chunks for page in chunk.to_pylist())
    for file_index, first_page in enumerate(pages):
        file_name = (
            f"pages-{TaskContext.get().partitionId():07d}-{file_index:05d}.warc.gz"
        )
        num_captures = bytes_written = 0
        with new_file(folder, file_name) as stream:
            for num_captures, page in enumerate(chain([first_page], pages), 1):
                bytes_written += stream.write(serialize_capture(page, date, level))
                if bytes_written >= archive_bytes:
                    break
        yield pa.record_batch(
            {"file": [file_name], "captures": [num_captures], "bytes": [bytes_written]}
        )


def _read_files(
    schema: pa.Schema, keep_payloads: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        with open_stream(path) as raw:
            stream = io.BufferedReader(
                MultiMemberGzipReader(raw) if path.endswith(".gz") else raw, 1 << 16
            )
            rows, buffered_bytes = [], 0
            for row in parse_records(stream, path.rpartition("/")[2], keep_payloads):
                rows.append(row)
                buffered_bytes += len(row.get("payload") or b"") + 1024
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)
