from collections import Counter

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from barcast.llm.frames import (
    MAX_BROADCAST_BYTES,
    fits_broadcast,
    lookup_join,
    with_group_min,
)
from tests.llm.prose import make_documents_df, ordered

ROWS, TASKS = 30_000, 32


@pytest.fixture
def hot_rows(spark):
    """Yield a skewed DataFrame (a third of rows have key 0), with AQE off so partitions aren't split or coalesced."""
    overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(TASKS),
    }
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    yield spark.range(ROWS).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    for name, value in original_conf.items():
        spark.conf.set(name, value)


def max_rows_per_task(rows) -> int:
    return max(Counter(row.task for row in rows).values())


@pytest.mark.usefixtures("either_join")
@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_matches_standard_join(spark, how):
    docs_df = make_documents_df(
        spark,
        [(1, "a"), (1, "a"), (2, "a"), (None, "a"), (3, "b"), (4, "c"), (5, None)],
    )
    lookup_df = spark.createDataFrame(
        [("a", 1), ("b", 2), ("b", 3), ("d", 4), (None, 5)], "text string, found int"
    )
    result_df = lookup_join(docs_df, lookup_df, "text", "doc_id", how)
    expected_df = docs_df.join(lookup_df, "text", how)
    assert result_df.dtypes == expected_df.dtypes
    assert ordered(result_df.collect()) == ordered(expected_df.collect())


@pytest.mark.usefixtures("nothing_broadcast")
def test_lookup_join_spreads_hot_key_across_partitions(spark, hot_rows):
    lookup_df = spark.range(ROWS).selectExpr("id AS key", "id + 1 AS found")
    rows = (
        lookup_join(hot_rows, lookup_df, "key", "id")
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert len(rows) == ROWS and all(row.found == row.key + 1 for row in rows)
    assert max_rows_per_task(rows) < 2 * ROWS / TASKS


@pytest.mark.usefixtures("nothing_broadcast")
def test_group_min_spreads_hot_key_across_partitions(hot_rows):
    rows = (
        with_group_min(hot_rows, "key", "id", "smallest")
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert len(rows) == ROWS and all(row.smallest == row.key for row in rows)
    assert max_rows_per_task(rows) < 2 * ROWS / TASKS


def test_broadcast_limit_accounts_for_row_count_and_width(spark):
    assert fits_broadcast(spark.range(0)) and fits_broadcast(spark.range(1000))
    assert not fits_broadcast(spark.range(1), MAX_BROADCAST_BYTES)
    assert not fits_broadcast(spark.range(1_000_000), lit(None).cast("int"))
