"""Tests that sizes and checksums combined from fragments match those of the concatenated document."""

import random
import zlib
from itertools import accumulate

import pytest

from barcast.functions.checksums import combine_crc32
from barcast.plans.logged_runs import measure_run_payloads
from barcast.queries.logged_runs import PAYLOAD_CHECKSUMS_SQL
from tests.comparison import assert_matches_sql

KEY, SCHEMA = ["run_id"], "run_id bigint"


def test_combined_crc32_matches_crc32_of_concatenated_bytes(spark):
    rng, rows, expected = random.Random(0), [], {}
    for case_id, sizes in enumerate(
        [[0], [7], [0, 5, 0], [1] * 40, [3, 70_001, 2**20, 9]]
    ):
        fragments = [rng.randbytes(size) for size in sizes]
        rows += [
            (case_id, zlib.crc32(fragment), sum(sizes[index + 1 :]))
            for index, fragment in enumerate(fragments)
        ]
        expected[case_id] = zlib.crc32(b"".join(fragments))
    # Powers of x modulo the CRC-32 polynomial have period 2**32 - 1, so terabyte lengths can be checked too.
    rows.append((9, 0xDEADBEEF, 4096 * (2**32 - 1)))
    fragments = spark.createDataFrame(rows, "number int, crc bigint, after bigint")
    assert dict(
        fragments.groupBy("number").agg(combine_crc32("crc", "after")).collect()
    ) == expected | {9: 0xDEADBEEF}


def test_payload_size_and_checksum_are_independent_of_fragment_boundaries(
    awkward, awkward_dir, tmp_path
):
    totals_df = measure_run_payloads(
        awkward, str(tmp_path / "payloads"), fragment_symbols=2
    )
    assert_matches_sql(totals_df, PAYLOAD_CHECKSUMS_SQL, awkward_dir)
    assert len(list(tmp_path.rglob("part-*"))) > len(list(tmp_path.rglob("run_id=*")))
