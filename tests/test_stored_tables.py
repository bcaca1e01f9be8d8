"""Tests that loads, upserts and refreshes are idempotent and safe to retry after an interruption."""

import datetime as dt
import random
import re
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, isnull, lit, raise_error

from barcast import files
from barcast.plans.indicator_table import TREND_GROUP, IndicatorTable
from barcast.plans.loads import BarTable, load_table, merge_bar_files
from barcast.queries import AS_OF, indicators, loads
from barcast.sinks import keyed_table
from barcast.sinks.keyed_table import KeyedTable
from barcast.sinks.layout import batch_folder_levels
from barcast.sinks.outputs import write_forecasts
from barcast.sources.prices import full_bars
from tests.builders import (
    timestamp_at,
    make_price_history,
    make_price_row,
    generate_random_walk,
    to_dataframe,
    write_inputs,
)
from tests.comparison import assert_matches_sql, assert_same_rows

SCHEMA = "key string, version int, value string"


@pytest.fixture
def rows(spark):
    return lambda *records: spark.createDataFrame(list(records), SCHEMA)


def values(table: KeyedTable) -> list[str]:
    return sorted(row.value for row in table.read().collect())


def get_batches_by_partition(*dfs) -> dict[tuple[str, str], set[str]]:
    """Map each (quarter, bucket) partition scanned by the DataFrames to the batches read from it."""
    batches_by_partition = {}
    for path in (path for df in dfs for path in df.inputFiles()):
        quarter, bucket, batch = re.search(
            r"quarter=(\d+)/bucket=(\d+)/write=0*(\d+-[a-z]+)", path
        ).groups()
        batches_by_partition.setdefault((quarter, bucket), set()).add(batch)
    return batches_by_partition


@pytest.fixture
def scans(monkeypatch) -> list:
    """Capture every scan of a date-partitioned table during the test."""
    dfs, original_scan = [], KeyedTable._scan

    def scan_spy(table, folders):
        df = original_scan(table, folders)
        dfs.extend([df] if table.date else [])
        return df

    monkeypatch.setattr(KeyedTable, "_scan", scan_spy)
    return dfs


@pytest.fixture
def written(monkeypatch) -> list:
    """Capture every DataFrame written during the test."""
    dfs, original_init = [], DataFrameWriter.__init__
    monkeypatch.setattr(
        DataFrameWriter,
        "__init__",
        lambda writer, df: dfs.append(df) or original_init(writer, df),
    )
    return dfs


def test_later_batches_insert_update_and_delete(spark, rows, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "table"), SCHEMA, ["key"])
    assert values(table) == []
    table.upsert(rows(("a", 5, "a1"), ("b", 5, "b1"), ("c", 5, "c1")))
    table.upsert(
        rows(("a", 1, "a2"), ("b", 1, None), ("d", 1, "d1")), delete_if=isnull("value")
    )
    assert values(table) == ["a2", "c1", "d1"]
    table.upsert(rows(("b", 0, "b3")))
    table.upsert(rows(("c", 0, "ignored")), batch=2)
    assert values(table) == ["a2", "b3", "c1", "d1"]


def test_read_uses_bloom_filter_when_updated_keys_exceed_broadcast_limit(
    spark, tmp_path, monkeypatch, plan_of
):
    monkeypatch.setattr(keyed_table, "MAX_BROADCAST_KEYS", 10)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    initial_df = spark.range(5000).selectExpr(
        "string(id) AS key", "int(id) AS version", "'old' AS value"
    )
    table.upsert(initial_df)
    table.upsert(
        initial_df.filter("version % 10 = 0").withColumn("value", lit("new")),
        delete_if=col("key") == "0",
    )
    assert "bit_or" in plan_of(table.read())
    actual = sorted(row[1:] for row in table.read().collect())
    assert actual == [
        (version, "old" if version % 10 else "new") for version in range(1, 5000)
    ]


def test_version_takes_precedence_over_batch_order_across_snapshots(
    spark, rows, tmp_path
):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["key"], ["version"], compact_after=2
    )
    for version in (2, 3, 1, 0):
        table.upsert(
            rows(("a", version, f"a{version}"), (f"k{version}", 0, f"k{version}"))
        )
    assert values(table) == ["a3", "k0", "k1", "k2", "k3"]
    assert (
        max(len(batches) for batches in get_batches_by_partition(table.read()).values())
        <= 2
    )


def test_only_partitions_with_many_batches_are_compacted(spark, tmp_path):
    schema = "key string, day date, value string"
    old_date = dt.date(2025, 1, 1)
    table = KeyedTable(
        spark, str(tmp_path), schema, ["key", "day"], date="day", compact_after=2
    )
    table.upsert(
        spark.createDataFrame([("a", old_date, "old"), ("a", AS_OF, "0")], schema)
    )
    for value in "123":
        table.upsert(spark.createDataFrame([("a", AS_OF, value)], schema))
    assert values(table) == ["3", "old"]
    by_quarter = {
        partition[0]: batches
        for partition, batches in get_batches_by_partition(table.read()).items()
    }
    assert by_quarter == {"20251": {"0-changes"}, "20262": {"2-snapshot", "3-changes"}}


def test_batch_order_is_preserved_across_folder_boundaries(spark, rows, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], compact_after=3)
    batches = [9, 10, 99, 100, 1234]
    for batch in batches:
        table.upsert(rows(("a", 0, f"a{batch}"), (f"k{batch}", 0, f"k{batch}")), batch)
    assert values(table) == ["a1234", "k10", "k100", "k1234", "k9", "k99"]
    assert (table.batches_from(10), table.next_batch()) == (batches[1:], 1235)
    assert sorted(row.value for row in table.changes(99).collect()) == ["a99", "k99"]


def test_upsert_file_listing_stays_bounded_as_history_grows(
    spark, rows, tmp_path, monkeypatch
):
    listed_entries, list_names = [], files.list_names
    monkeypatch.setattr(
        files,
        "list_names",
        lambda *args: listed_entries.extend(names := list_names(*args)) or names,
    )

    def count_listed_entries(num_batches: int) -> int:
        # Simulate earlier writes with empty folders, with a snapshot every 30 batches.
        folder = tmp_path / str(num_batches)
        for kind, interval in (("changes", 1), ("snapshot", 30)):
            for batch in range(0, num_batches, interval):
                batch_path = "/".join(
                    map("=".join, batch_folder_levels(batch, f"{kind}-0").items())
                )
                for parent in ("_writes", "quarter=0/bucket=0", "quarter=0/bucket=1"):
                    (folder / parent / batch_path).mkdir(parents=True)
        listed_entries.clear()
        table = KeyedTable(spark, str(folder), SCHEMA, ["key"])
        table.upsert(rows(("a", 0, "new")))
        assert values(table) == ["new"]
        return len(listed_entries)

    baseline_count, *long_history_counts = map(count_listed_entries, (29, 1019, 5999))
    assert max(long_history_counts) < 3 * baseline_count


def test_uncommitted_batch_is_invisible_and_can_be_retried(
    spark, rows, tmp_path, monkeypatch
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.upsert(rows(("a", 0, "a1")))
    with pytest.raises(PySparkException):
        table.upsert(
            rows(("a", 0, "a2")).withColumn(
                "value", raise_error("stopped").cast("string")
            )
        )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(
            files, "write_text", Mock(side_effect=OSError("stopped before the marker"))
        )
        table.upsert(rows(("a", 0, "unmarked")))
    assert values(table) == ["a1"]
    table.upsert(rows(("b", 0, "b1")))
    assert values(table) == ["a1", "b1"]


def test_write_forecasts_overwrites_only_matching_partitions(spark, tmp_path):
    path = str(tmp_path / "table")
    other_day = dt.date(2026, 6, 25)

    def publish(*records) -> list:
        df = spark.createDataFrame(
            list(records), "symbol string, job_version string, as_of date"
        )
        write_forecasts(df, path)
        return sorted(spark.read.parquet(path).collect())

    unaffected_rows = [("001", "v1", other_day), ("001", "v2", AS_OF)]
    publish(*unaffected_rows, ("001", "v1", AS_OF), ("002", "v1", AS_OF))
    new_row = ("003", "v1", AS_OF)
    assert (
        publish(new_row) == publish(new_row) == publish() == [*unaffected_rows, new_row]
    )


def test_load_table_is_idempotent(awkward, tmp_path):
    first_load = [
        table.toArrow() for table in load_table(awkward, "price_bars", str(tmp_path))
    ]
    for table, expected in zip(
        load_table(awkward, "price_bars", str(tmp_path)), first_load
    ):
        assert_same_rows(table, expected, rtol=0, atol=0)


def test_unusable_files_and_invalid_lines_are_quarantined(awkward, tmp_path):
    quarantine = load_table(awkward, "bar_files", str(tmp_path)).quarantine.distinct()
    assert dict(quarantine.groupBy("reason").count().collect()) == {
        "unusable_file": 4,
        "field_count": 2,
        "bad_date": 1,
        "bad_open": 3,
        "bad_close": 1,
        "bad_volume": 2,
    }


def test_every_upload_is_either_loaded_or_quarantined(awkward, tmp_path):
    quarantine = load_table(awkward, "past_uploads", str(tmp_path)).quarantine
    sql = f"""
    SELECT * FROM past_uploads ANTI JOIN ({loads.UPLOAD_RECORDS_SQL}) USING (upload_id)
    WHERE body IS DISTINCT FROM '{{}}'
    """
    assert_matches_sql(quarantine.drop("reason"), sql, awkward.folder)


def test_merge_bar_files_is_idempotent(awkward, tmp_path):
    merge_bar_files(awkward, str(tmp_path))
    merged = merge_bar_files(awkward, str(tmp_path))
    assert_matches_sql(merged, loads.BARS_UPSERT_SQL, awkward.folder)
    selected_bars = merged.filter(
        "ticker = 'AAA' AND bar_date BETWEEN '2026-06-13' AND '2026-06-17'"
    )
    outcomes = [row.outcome for row in sorted(selected_bars.collect())]
    assert outcomes == ["inserted", "kept", "updated", "kept"]


def test_indicator_updates_rewrite_only_from_the_changed_date(spark, tmp_path):
    history = make_price_history("LONG", generate_random_walk(1300, 0))
    late_bar = history.pop(-10)
    flat_history = make_price_history("FLAT", [0.1] * 70 + [0.2])
    correction = make_price_row(
        "LONG", history[1]["bar_ts"].date(), 55.0, fetched_at=timestamp_at(AS_OF)
    )
    updates = [
        (history[:-1] + flat_history[:1], 1299),
        (history[-1:] + flat_history[1:70], 70),
        ([late_bar, flat_history[70]], 11),
        ([late_bar], 10),
        ([make_price_row("LONG", AS_OF, None)], 0),
        ([correction], 1299),
    ]
    table = IndicatorTable(spark, str(tmp_path / "table"))
    applied_rows = []
    columns = [
        "ticker",
        "bar_date",
        "bar_no",
        "sma_20",
        "macd",
        "rsi",
        "obv",
        "volume_ma_60",
    ]
    sql = f"SELECT {', '.join(columns)} FROM ({indicators.ALL_INDICATORS_SQL})"
    for batch, (feed, expected_change_count) in enumerate(updates):
        table.update(
            to_dataframe(spark, "price_bars", random.Random(0).sample(feed, len(feed)))
        )
        applied_rows += feed
        assert table.changes(batch).count() == expected_change_count
        cumulative_input_dir = write_inputs(
            tmp_path / f"inputs-{batch}", price_bars=applied_rows
        )
        assert_matches_sql(table.read().select(*columns), sql, cumulative_input_dir)


def test_indicators_are_written_without_an_extra_shuffle(
    spark, tmp_path, monkeypatch, written, plan_of
):
    monkeypatch.setattr(keyed_table, "MIN_WRITER_ROWS", 100)
    feed = [
        row
        for seed in range(40)
        for row in make_price_history(f"T{seed}", generate_random_walk(10, seed))
    ]
    table = IndicatorTable(spark, str(tmp_path / "table"))
    table.update(to_dataframe(spark, "price_bars", feed))
    assert "Exchange" not in plan_of(written[0]).rpartition("Window")[0]
    assert len(table.read().inputFiles()) <= len(feed) / keyed_table.MIN_WRITER_ROWS
    columns = ["ticker", "bar_date", "macd", "rsi", "obv"]
    sql = f"SELECT {', '.join(columns)} FROM ({indicators.ALL_INDICATORS_SQL})"
    assert_matches_sql(
        table.read().select(*columns),
        sql,
        write_inputs(tmp_path / "inputs", price_bars=feed),
    )


def test_update_filters_out_unneeded_stored_rows_before_shuffle(
    spark, tmp_path, written, plan_of, request
):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    request.addfinalizer(
        lambda: spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    )
    feed = make_price_history("AAA", generate_random_walk(30, 0))
    table = IndicatorTable(spark, str(tmp_path), [TREND_GROUP])
    table.update(to_dataframe(spark, "price_bars", feed[:-1]))
    written.clear()
    table.update(to_dataframe(spark, "price_bars", feed[-1:]))
    (join,) = re.findall(r"\w+Join .*", plan_of(written[0]))
    assert join.startswith("BroadcastHashJoin") and "read_from" in join
    assert [row.bar_no for row in table.changes(1).collect()] == [30]


def test_single_bar_update_scans_only_partitions_in_its_window_frame(
    spark, tmp_path, scans
):
    feed = [
        row
        for seed in range(6)
        for row in make_price_history(f"T{seed}", generate_random_walk(600, seed))
    ]
    initial_df, update_df = (
        to_dataframe(spark, "price_bars", records) for records in (feed[:-1], feed[-1:])
    )
    table = IndicatorTable(spark, str(tmp_path / "indicators"))
    bars = BarTable(spark, str(tmp_path / "bars"))
    table.update(initial_df)
    scans.clear()
    table.update(update_df)
    scanned_partitions = set(get_batches_by_partition(*scans))
    ((quarter, bucket),) = get_batches_by_partition(table.changes(1))
    assert scanned_partitions == {(quarter, bucket)} and quarter == "20262"
    assert len(get_batches_by_partition(table.read())) == 20

    bars.start_with(full_bars(initial_df))
    scans.clear()
    bars.merge(full_bars(update_df))
    assert set(get_batches_by_partition(*scans)) == scanned_partitions
