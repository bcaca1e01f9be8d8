import base64
import datetime as dt
import gzip
import hashlib
import re

import pyarrow.parquet as pq
import pytest

from barcast.llm import frames, queries, warc
from barcast.llm.frames import store
from tests.llm.prose import make_documents_df, ordered, generate_text

PAGES_SCHEMA = "page_id bigint, url string, html string"
NOON = dt.datetime(2026, 1, 2, 12)


def reference_index(pages, min_revisit_bytes: int = 0) -> list[tuple]:
    first_id_by_payload, rows = {}, []
    for page_id, _, html in sorted(
        set(pages), key=lambda page: (page[0] is None, page[0] or 0)
    ):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        is_revisit = (
            payload in first_id_by_payload and len(payload) >= min_revisit_bytes
        )
        rows.append(
            (
                page_id,
                len(payload),
                digest,
                *(
                    ("revisit", first_id_by_payload[payload])
                    if is_revisit
                    else ("response", None)
                ),
            )
        )
        first_id_by_payload.setdefault(payload, page_id)
    return ordered(rows)


def make_warc_record(
    record_type: str,
    record_id: str,
    *concurrent_ids: str,
    block: bytes = b"",
    more: str = "",
) -> bytes:
    concurrent_headers = "".join(
        f"WARC-Concurrent-To: <urn:{concurrent_id}>\r\n"
        for concurrent_id in concurrent_ids
    )
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Record-ID:\r\n <urn:{record_id}>\r\n{concurrent_headers}{more}"
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


@pytest.mark.parametrize(
    ("min_revisit_bytes", "broadcast_bytes"), [(0, 1 << 20), (5, -1)]
)
def test_pages_round_trip_as_complete_captures(
    spark, tmp_path, monkeypatch, min_revisit_bytes, broadcast_bytes
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", broadcast_bytes)
    # Synthetic test pages. One body mimics a WARC record, and one URL attempts header injection.
    bodies = [
        None,
        "",
        "tiny",
        "<p>é 東京</p>",
        "\r\n\r\n" + make_warc_record("response", "fake").decode(),
        generate_text(0, 50_000),
    ]
    pages = [
        (100 - i, f"https://example.org/{i}?q=é#top", bodies[i % 6]) for i in range(30)
    ]
    pages += [
        pages[0],
        (7, None, "no address"),
        (8, "http://a/\r\nWARC-Type: x", "odd"),
        (None, "b", bodies[3]),
    ]
    output_dir = str(tmp_path / "web archives")
    manifest_df = warc.write_archives(
        make_documents_df(spark, pages, PAGES_SCHEMA),
        output_dir,
        NOON,
        min_revisit_bytes,
        archive_bytes=3000,
    )
    assert (
        sum(file.captures for file in manifest_df.collect()) == len(pages)
        and manifest_df.count() > 3
    )

    captures_df = store(
        warc.assemble_captures(store(warc.read_records(spark, output_dir), "records")),
        "captures",
    )
    assert ordered(
        warc.build_page_index(captures_df).drop("target_uri").collect()
    ) == reference_index(pages, min_revisit_bytes)
    payload_by_id = {str(page_id): (body or "").encode() for page_id, _, body in pages}
    for capture in captures_df.collect():
        (request,), (metadata,) = capture.requests, capture.metadata
        assert request.http_head.startswith("GET /") and request.concurrent_to == [
            capture.capture_id
        ]
        assert (capture.response.date, capture.response.error) == (
            "2026-01-02T12:00:00Z",
            None,
        )
        has_payload = capture.response.record_type == "response"
        assert capture.response.payload == (
            payload_by_id[metadata.fields.get("page-id", "None")]
            if has_payload
            else None
        )


def test_records_are_joined_in_any_direction_and_across_files(spark, tmp_path):
    records_a = [
        make_warc_record("warcinfo", "info"),
        make_warc_record("request", "q1"),
    ]
    records_a += [
        make_warc_record("metadata", "m2", "q2"),
        make_warc_record("response", "r3"),
    ]
    records_b = [
        make_warc_record("response", "r1", "q1"),
        make_warc_record("metadata", "m1", "q1"),
        make_warc_record("metadata", "n1", "gone", "r1"),
    ]
    records_b += [
        make_warc_record("request", "q2", "r2"),
        make_warc_record("metadata", "n2", "m2"),
        make_warc_record("resource", "r2"),
    ]
    records_b += [
        make_warc_record("metadata", "o1", "gone"),
        make_warc_record("request", "lone", "lost"),
        records_a[1],
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records_a))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records_b)))
    captures = warc.assemble_captures(
        store(warc.read_records(spark, str(tmp_path)), "records")
    ).collect()
    actual = {
        row.capture_id[4:]: (
            row.response is not None,
            [record.record_id[4:] for record in row.requests + row.metadata],
        )
        for row in captures
    }
    assert actual == {
        "r1": (True, ["q1", "m1", "n1", "o1"]),
        "r2": (True, ["q2", "m2", "n2"]),
        "r3": (True, []),
        "lone": (False, ["lone"]),
    }


@pytest.mark.usefixtures("nothing_broadcast")
def test_skewed_concurrent_id_uses_salted_join(spark, tmp_path, monkeypatch, plan_of):
    metadata_records = [
        make_warc_record("metadata", f"m{i}", "crawl") for i in range(600)
    ]
    (tmp_path / "a.warc").write_bytes(
        b"".join(
            [
                *metadata_records,
                make_warc_record("response", "r"),
                make_warc_record("request", "q", "r"),
            ]
        )
    )
    records_df = store(warc.read_records(spark, str(tmp_path)), "records")
    plans = []
    monkeypatch.setattr(
        warc, "store", lambda df, name: plans.append(plan_of(df)) or store(df, name)
    )
    actual = {
        row.capture_id[4:]: len(row.requests + row.metadata)
        for row in warc.assemble_captures(records_df).collect()
    }
    assert actual == dict.fromkeys(["r", *(f"m{i}" for i in range(600))], 1)
    assert plans and all(
        re.search(r"Join \[name#\d+, salt_+#\d+\].*LeftOuter", plan) for plan in plans
    )


def test_reports_corrupt_records_and_continues_reading(spark, tmp_path):
    # These archives are intentionally corrupted for the test.
    bad_digest_record = make_warc_record(
        "resource", "b", block=b"x", more=f"WARC-Payload-Digest: sha1:{'A' * 32}\r\n"
    )
    truncated_record = make_warc_record("resource", "c", block=b"long enough")[:-9]
    (tmp_path / "a.warc").write_bytes(
        make_warc_record("resource", "a")
        + b"noise\nnoise\n"
        + bad_digest_record
        + truncated_record
    )
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(make_warc_record("resource", "d"))
        + gzip.compress(truncated_record)[:-20]
    )
    actual = [
        (row.record_id, row.error is not None)
        for row in warc.read_records(spark, str(tmp_path)).collect()
    ]
    assert ordered(actual) == ordered(
        [("urn:a", False), ("urn:b", True), ("urn:d", False), *[(None, True)] * 3]
    )


def test_corrupt_gzip_member_does_not_affect_other_records(spark, tmp_path):
    blocks = [generate_text(i, 40_000 if i == 3 else 50).encode() for i in range(7)]
    members = [
        gzip.compress(make_warc_record("resource", str(i), block=block))
        for i, block in enumerate(blocks)
    ]
    # Intentionally corrupt a short record, a long record and a gzip member header.
    for i, offset in ((1, 60), (3, 30_000), (5, 0)):
        members[i] = members[i][:offset] + b"\xff" * 8 + members[i][offset + 8 :]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members))
    actual = [
        row.record_id or row.record_type
        for row in warc.read_records(spark, str(tmp_path)).collect()
    ]
    assert actual == [
        "urn:0",
        "damaged",
        "urn:2",
        "damaged",
        "urn:4",
        "damaged",
        "urn:6",
    ]


def test_deduplicates_repeated_records(spark, tmp_path):
    capture_bytes = (
        make_warc_record("request", "q", "r")
        + make_warc_record("response", "r")
        + make_warc_record("metadata", "m", "r")
    )
    (tmp_path / "a.warc").write_bytes(
        capture_bytes * 5000 + make_warc_record("metadata", "m", "q")
    )
    (capture,) = warc.assemble_captures(
        store(warc.read_records(spark, str(tmp_path)), "records")
    ).collect()
    records = capture.response, *capture.requests, *capture.metadata
    assert [record.record_id for record in records] == ["urn:r", "urn:q", "urn:m"]


def test_empty_input(spark, tmp_path):
    make_documents_df(spark, [], PAGES_SCHEMA).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    assert queries.archived_pages(spark, str(tmp_path)).count() == 0


def test_sample_pages(spark, medium_dir):
    pages = list(
        zip(*pq.read_table(f"{medium_dir}/pages.parquet").to_pydict().values())
    )
    assert ordered(
        queries.archived_pages(spark, medium_dir).drop("target_uri").collect()
    ) == reference_index(pages)
