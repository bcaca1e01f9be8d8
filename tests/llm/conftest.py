import os

import pyarrow.parquet as pq
import pytest

from barcast.llm import frames


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def corpus(medium_dir) -> list[tuple]:
    """Return the sample documents as (doc_id, text) tuples."""
    table = pq.read_table(f"{medium_dir}/documents.parquet", columns=["doc_id", "text"])
    return list(zip(*table.to_pydict().values()))


@pytest.fixture(scope="session")
def large_dir(samples_dir) -> str:
    return os.path.join(samples_dir, "sf0.1")


@pytest.fixture
def nothing_broadcast(spark, monkeypatch):
    """Disable broadcast joins to exercise the plans used when every table is too large to broadcast."""
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request):
    if request.param == "salted":
        request.getfixturevalue("nothing_broadcast")
