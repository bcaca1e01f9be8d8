"""Read and write tokenized corpora as flat binary files that a training data loader can memory-map.

A folder contains shards in ascending doc_id order. All numbers are little-endian:

- ``NAME.tokens``: token ids as unsigned 16-bit integers, or 32-bit for larger vocabularies;
- ``NAME.offsets``: unsigned 64-bit offsets of each document's first token, followed by the token count;
- ``NAME.ids``: signed 64-bit doc_ids.

``manifest`` is a Parquet table with one row per shard. Its ``base`` column, the token count of all earlier
shards, converts a shard offset to a global offset. It is written last and marks the folder as complete.
"""

import os
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from barcast import files
from barcast.llm.arrays import (
    BATCH_BYTES,
    binary_array,
    lengths_to_offsets,
    flatten_binary,
    flatten_lists,
    list_array,
    slices_by_size,
)
from barcast.llm.frames import text_bytes
from barcast.llm.storage import new_file, open_mapped, read_bytes
from barcast.llm.words import CachedWordMapper, cache_per_worker
from barcast.runtime import shuffle_partitions
from barcast.sinks.parquet import write_table

SHARD_SCHEMA = (
    "name string, token_bits int, documents bigint, unnamed bigint, tokens bigint"
)
SHARD_TOKENS = 1 << 28
TEXT_BATCH_SIZE = 1024


@dataclass(frozen=True)
class TokenEncoder:
    """A serialized ``tokenizers`` definition and the EOS token id appended to every document.

    Set ``word_by_word`` if the tokenizer always splits before whitespace and between letters and
    punctuation. The token ids are then unchanged, and each distinct word is encoded once per worker.
    """

    definition: str
    end_id: int
    word_by_word: bool = False

    @classmethod
    def from_file(
        cls, path: str, end_id: int, word_by_word: bool = False
    ) -> "TokenEncoder":
        return cls(read_bytes(path).decode(), end_id, word_by_word)

    def open(self) -> tuple[Callable[[pa.Array], tuple[np.ndarray, np.ndarray]], int]:
        """Load the tokenizer in a task. Return a function mapping texts to (ids, lengths), and the bits per id."""
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        token_bits = (
            16 if max(self.end_id, *tokenizer.get_vocab().values()) < 2**16 else 32
        )

        def iter_token_ids(texts: list[str]) -> Iterator[list[int]]:
            for batch in batched(texts, TEXT_BATCH_SIZE):
                yield from (
                    encoding.ids
                    for encoding in tokenizer.encode_batch_fast(
                        batch, add_special_tokens=False
                    )
                )

        def tokenize_full_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            decoded = [text.decode(errors="replace") for text in texts.to_pylist()]
            return flatten_lists(
                pa.array(iter_token_ids(decoded), pa.list_(pa.uint32()))
            )

        tokenize = (
            CachedWordMapper(iter_token_ids, pa.uint32())
            if self.word_by_word
            else tokenize_full_texts
        )

        def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            ids, offsets = tokenize(texts)
            return (
                np.insert(ids.astype(f"<u{token_bits // 8}"), offsets[1:], self.end_id),
                np.diff(offsets) + 1,
            )

        return encode, token_bits


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoder: TokenEncoder,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Tokenize every text without truncation, write the shards to a new ``folder`` and return the manifest.

    Null or empty text is encoded as just the EOS token. Rows that share a doc_id are all written, ordered
    by text, and null doc_ids come first. Empty input gives an empty manifest. Other columns are ignored.
    A task closes a shard shortly after it reaches ``shard_tokens``, and a retried task overwrites its
    own shards.
    """
    spark = docs.sparkSession
    folder = files.create_new_directory(spark, folder)
    texts = docs.select(col("doc_id").cast("bigint"), text_bytes("text").alias("text"))
    ordered = texts.repartitionByRange(
        shuffle_partitions(spark), "doc_id"
    ).sortWithinPartitions("doc_id", "text")
    shards = ordered.mapInArrow(
        partial(_write_shards, folder, cache_per_worker(encoder.open), shard_tokens),
        SHARD_SCHEMA,
    )
    # A single-partition window is safe here because there is only one row per shard.
    base_offset = F.sum("tokens").over(
        Window.partitionBy(lit(0)).orderBy("name")
    ) - col("tokens")
    return write_table(shards.withColumn("base", base_offset), f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Return each document's doc_id, global token offset ``start``, n_tokens and ids, including the EOS token.

    The ids are an array or, if ``packed``, a binary value of little-endian unsigned 32-bit integers.
    """
    shards = spark.read.parquet(f"{folder}/manifest").repartition(
        shuffle_partitions(spark)
    )
    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if packed else 'array<int>'}"
    return shards.mapInArrow(
        partial(_read_shards, files.qualify_path(spark, folder), packed), schema
    )


class TokenShard:
    """Random-access reader for the documents of one shard, given its manifest entry."""

    def __init__(self, folder: str, entry: dict) -> None:
        path = f"{folder}/{entry['name']}"
        self.offsets = np.frombuffer(
            open_mapped(f"{path}.offsets").read_buffer(), "<i8"
        )
        doc_ids = np.frombuffer(open_mapped(f"{path}.ids").read_buffer(), "<i8")
        self.doc_ids = pa.array(
            doc_ids, mask=np.arange(len(doc_ids)) < entry["unnamed"]
        )
        self.file = open_mapped(f"{path}.tokens")
        self.width = entry["token_bits"] // 8
        if (len(self.offsets) - 1, self.file.size()) != (
            entry["documents"],
            entry["tokens"] * self.width,
        ):
            raise ValueError(f"{path} does not have the size that its manifest states")

    def tokens(self, first: int, stop: int) -> np.ndarray:
        """Return a zero-copy view of the token ids of the documents at indices [``first``, ``stop``)."""
        start_byte, end_byte = self.offsets[[first, stop]] * self.width
        self.file.seek(start_byte)
        return np.frombuffer(
            self.file.read_buffer(end_byte - start_byte), f"<u{self.width}"
        )


def _write_shards(
    folder: str,
    open_encoder: Callable,
    shard_tokens: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    max_chunk_bytes = min(BATCH_BYTES, shard_tokens)
    chunks = (
        batch[rows]
        for batch in batches
        for rows in slices_by_size(flatten_binary(batch["text"])[1], max_chunk_bytes)
    )
    for shard_index, first_chunk in enumerate(chunks):
        encode, token_bits = open_encoder()
        name = f"shard-{TaskContext.get().partitionId():07d}-{shard_index:05d}"
        doc_ids, lengths, num_tokens = [], [], 0
        with new_file(folder, f"{name}.tokens") as stream:
            for chunk in chain([first_chunk], chunks):
                ids, chunk_lengths = encode(chunk["text"])
                stream.write(ids)
                doc_ids.append(pa.concat_arrays([chunk["doc_id"]]))
                lengths.append(chunk_lengths)
                if (num_tokens := num_tokens + len(ids)) >= shard_tokens:
                    break
        doc_ids = pa.concat_arrays(doc_ids)
        with new_file(folder, f"{name}.offsets") as stream:
            stream.write(lengths_to_offsets(np.concatenate(lengths)).astype("<u8"))
        with new_file(folder, f"{name}.ids") as stream:
            stream.write(doc_ids.fill_null(0).to_numpy().astype("<i8"))
        counts = {
            "documents": [len(doc_ids)],
            "unnamed": [doc_ids.null_count],
            "tokens": [num_tokens],
        }
        yield pa.record_batch(
            {"name": [name], "token_bits": pa.array([token_bits], pa.int32())} | counts
        )


def _read_shards(
    folder: str, packed: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        shard = TokenShard(folder, entry)
        for rows in slices_by_size(shard.offsets, BATCH_BYTES // 4):
            offsets = shard.offsets[rows.start : rows.stop + 1]
            ids = shard.tokens(rows.start, rows.stop)
            relative_offsets = offsets - offsets[0]
            yield pa.record_batch(
                {
                    "doc_id": shard.doc_ids[rows],
                    "start": entry["base"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": (binary_array if packed else list_array)(
                        ids.astype("<i4"), relative_offsets
                    ),
                }
            )
