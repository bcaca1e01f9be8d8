"""Tests for retrying tasks that fail mid-write, on workers that do not have the package installed."""

import subprocess
import sys
from pathlib import Path

import pytest

from barcast.llm.storage import new_file

RETRY_JOB_SCRIPT = """
import datetime, sys
repository, data_dir, tokenizer_dir, folder = sys.argv[1:]
sys.path.insert(0, repository)
from contextlib import contextmanager
from pyspark import TaskContext
from pyspark.sql import SparkSession
from barcast.llm import queries, storage, token_files, warc

settings = {"spark.ui.enabled": "false", "spark.checkpoint.dir": folder, "spark.sql.shuffle.partitions": "2"}
spark = SparkSession.builder.master("local[2,3]").config(map=settings).getOrCreate()
spark.sparkContext.setLogLevel("OFF")
new_file = storage.new_file

@contextmanager
def unreliable_file(folder, name):
    attempt = TaskContext.get().attemptNumber()
    with new_file(folder, name) as stream:
        yield stream
        assert attempt > 0, "lost before the file is whole"
    assert attempt > 1, "lost after the file is whole"

def results():
    found = queries.archived_pages(spark, data_dir), queries.token_file_index(spark, data_dir, tokenizer_dir)
    return [sorted(rows.collect()) for rows in found]

undisturbed = results()
warc.new_file = token_files.new_file = unreliable_file
assert all(undisturbed) and results() == undisturbed
"""


def test_new_file_writes_atomically(tmp_path):
    with pytest.raises(OSError), new_file(f"file:{tmp_path}", "data") as stream:
        stream.write(b"half")
        raise OSError("lost")
    assert not (tmp_path / "data").exists()
    for content in (b"first attempt", b"second"):
        with new_file(f"file://{tmp_path}", "data") as stream:
            stream.write(content)
        assert (tmp_path / "data").read_bytes() == content


def test_writers_are_idempotent_across_task_retries(small_dir, tokenizer_dir, tmp_path):
    script_args = [
        str(Path(__file__).parents[2]),
        small_dir,
        tokenizer_dir,
        str(tmp_path / "shared"),
    ]
    subprocess.run(
        [sys.executable, "-c", RETRY_JOB_SCRIPT, *script_args],
        cwd=tmp_path,
        check=True,
        timeout=600,
    )
    assert list(tmp_path.glob("shared/*/archives-*/.*.draft")) and list(
        tmp_path.glob("shared/*/tokens-*/.*.draft")
    )
