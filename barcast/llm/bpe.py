"""Byte-level BPE using dynamic programming over prefixes.

A token sequence is a valid BPE encoding if and only if every adjacent token pair is the encoding of
its own bytes (Berglund and van der Merwe, 2023). Each prefix therefore has exactly one valid last
token: the one compatible with the token before it. The table of last tokens is built byte by byte
without changing earlier entries, so appends are exact and entries before an edit can be reused.
"""

import base64
import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lit, struct

from barcast.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    flatten_binary,
    list_array,
    row_sums,
    find_run_offsets,
    slices_by_size,
    rebatch_by_size,
)
from barcast.llm.frames import text_bytes
from barcast.llm.storage import read_bytes
from barcast.llm.words import CachedWordMapper, cache_per_worker, find_word_boundaries

# Matches contractions, letters, digits, other symbols and whitespace. Tokens never span two matches.
PRETOKENIZE_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{s}{L}{N}]+|[{s}]+(?![^{s}])|[{s}]+"
)
CHARACTER_CLASSES = {"L": r"\p{L}", "N": r"\p{N}", "s": r"\s"}
SURROGATES = range(0xD800, 0xE000)
PAIR_CACHE_SIZE = 1 << 18
NO_RANK = 2**31
# Bounds memory use, since decoding allocates several temporary values per token.
TOKEN_BATCH_SIZE = 1 << 18


def _expand_character_class(character_class: str) -> str:
    """Expand a character class into code point ranges, using tiktoken's Unicode version.

    These vocabularies are used with tiktoken, and other regex engines would split rare characters differently.
    """
    code_points = np.r_[
        : SURROGATES.start, SURROGATES.stop : sys.maxunicode + 1
    ].astype("<u4")
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    matcher = tiktoken.Encoding(
        "class", pat_str=character_class, mergeable_ranks=byte_ranks, special_tokens={}
    )
    matched = bytes(
        matcher.encode_ordinary(code_points.tobytes().decode("utf-32-le"))
    ).decode()
    members = np.frombuffer(matched.encode("utf-32-le"), "<u4")
    runs = find_run_offsets(members - np.arange(len(members)))
    return "".join(
        rf"\U{first:08x}-\U{last:08x}"
        for first, last in zip(members[runs[:-1]], members[runs[1:] - 1])
    )


PRETOKENIZE_REGEX = re.compile(
    PRETOKENIZE_PATTERN.format_map(
        {
            name: _expand_character_class(pattern)
            for name, pattern in CHARACTER_CLASSES.items()
        }
    )
)


@dataclass(frozen=True)
class BytePairEncoding:
    """A BPE vocabulary in which each token's id is also its merge rank. Lower ranks merge first."""

    ranks: dict[bytes, int]

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must hold all 256 single bytes")

    @classmethod
    def from_file(cls, path: str) -> "BytePairEncoding":
        """Load a ``.tiktoken`` file, in which each line holds a base64-encoded token and its rank."""
        lines = (line.split() for line in read_bytes(path).splitlines() if line.strip())
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, text: str = "text") -> Column:
        """Encode each full text as token ids, without special tokens. Null or empty text yields no ids.

        Runs in linear time, even for a single very long word. Invalid UTF-8 is replaced with U+FFFD.
        """
        get_encoder = cache_per_worker(
            lambda: CachedWordMapper(PrefixTable(self.ranks).encode, pa.int32())
        )

        @arrow_udf("array<int>")
        def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = get_encoder()
            for texts in rebatch_by_size(batches):
                yield list_array(*encoder(texts))

        return bpe_encode(text_bytes(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. Returns null if the list is null or contains a null or unknown id."""

        @arrow_udf("binary")
        def bpe_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            decoder = _TokenDecoder(self.ranks)
            for batch in batches:
                for row_slice in slices_by_size(_list_offsets(batch), TOKEN_BATCH_SIZE):
                    yield decoder.texts(batch[row_slice])

        return bpe_decode(ids)

    def round_trip(self, text: str = "text") -> Column:
        """Encode and decode in a single Python UDF, returning a struct of ``ids`` and ``decoded`` bytes."""
        get_codec = cache_per_worker(
            lambda: (
                CachedWordMapper(PrefixTable(self.ranks).encode, pa.int32()),
                _TokenDecoder(self.ranks),
            )
        )

        @arrow_udf("struct<ids: array<int>, decoded: binary>")
        def bpe_round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder, decoder = get_codec()
            for texts in rebatch_by_size(batches):
                ids = list_array(*encoder(texts))
                for row_slice in slices_by_size(_list_offsets(ids), TOKEN_BATCH_SIZE):
                    yield pa.StructArray.from_arrays(
                        [ids[row_slice], decoder.texts(ids[row_slice])],
                        ["ids", "decoded"],
                    )

        return bpe_round_trip(text_bytes(text))

    def edit(
        self,
        ids: Column | str,
        start: Column | str,
        stop: Column | str,
        replacement: Column | str,
    ) -> Column:
        """Return the token ids after replacing bytes ``start`` to ``stop`` of the text with ``replacement``.

        Only the affected words are re-encoded. Offsets are clamped to the text and should fall on
        character boundaries. Returns null if any argument is null or an id is unknown.
        """

        @arrow_udf("array<int>")
        def bpe_edit(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            decoder = _TokenDecoder(self.ranks)
            table = PrefixTable(self.ranks)
            for batch in batches:
                yield pa.array(
                    (_apply_edit(decoder, table, *row.values()) for row in batch),
                    pa.list_(pa.int32()),
                )

        arguments = struct(ids, start, stop, replacement)
        return bpe_edit(
            arguments.cast(
                "struct<ids: array<int>, start: bigint, stop: bigint, insert: binary>"
            )
        )

    def append(self, ids: Column | str, text: Column | str) -> Column:
        """Return the token ids after appending ``text``, identical to encoding the concatenated text."""
        return self.edit(ids, lit(2**62), lit(2**62), text)


class PrefixTable:
    """Incremental BPE encoder. ``last[n]`` is the last token in the encoding of ``data[:n]``."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.endings = {token[start:] for token in ranks for start in range(len(token))}
        self.fitting: dict[tuple[bytes, bytes], bool] = {}
        self.data = b""
        self.last = [b""]

    def append(self, chunk: bytes) -> None:
        """Extend the table. Exactly one token ending at each byte is compatible with the preceding token."""
        data = self.data = self.data + chunk
        last_tokens = self.last
        suffixes = self.endings
        pair_cache = self.fitting
        for end in range(len(last_tokens), len(data) + 1):
            start = end - 1
            while start and data[start - 1 : end] in suffixes:
                start -= 1
            while True:
                pair = last_tokens[start], data[start:end]
                if pair[1] in self.ranks and (
                    pair_cache[pair] if pair in pair_cache else self._fits(pair)
                ):
                    break
                start += 1
            last_tokens.append(pair[1])

    def rewrite(self, data: bytes) -> None:
        """Rebuild the table for ``data``, reusing the entries before the first changed byte."""
        prefix_length = len(commonprefix([self.data, data]))
        self.data = data[:prefix_length]
        del self.last[prefix_length + 1 :]
        self.append(data[prefix_length:])

    def ids(self) -> list[int]:
        """Return the token ids of ``data`` by backtracking from the end of the table."""
        ids, end = [], len(self.data)
        while end:
            ids.append(self.ranks[self.last[end]])
            end -= len(self.last[end])
        return ids[::-1]

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Return each text's token ids. Pre-tokens are encoded in sorted order to reuse shared prefixes.

        A pre-token found in the vocabulary maps directly to its id, even if no merge sequence produces it.
        """
        pretokenized = [PRETOKENIZE_REGEX.findall(text) for text in texts]
        ids_by_pretoken = {}
        for pretoken in sorted(
            {pretoken for pretokens in pretokenized for pretoken in pretokens}
        ):
            data = pretoken.encode()
            if data in self.ranks:
                ids_by_pretoken[pretoken] = [self.ranks[data]]
            else:
                self.rewrite(data)
                ids_by_pretoken[pretoken] = self.ids()
        return [
            [
                token_id
                for pretoken in pretokens
                for token_id in ids_by_pretoken[pretoken]
            ]
            for pretokens in pretokenized
        ]

    def _fits(self, pair: tuple[bytes, bytes]) -> bool:
        """Check whether BPE-encoding the pair's concatenated bytes yields the same two tokens."""
        data, get_rank = b"".join(pair), self.ranks.get
        offsets = list(range(len(data) + 1))
        boundary = len(pair[0])
        merge_ranks = [get_rank(data[i : i + 2], NO_RANK) for i in range(len(data) - 1)]
        while (
            merge_ranks
            and (min_rank := min(merge_ranks)) < NO_RANK
            and offsets[(i := merge_ranks.index(min_rank)) + 1] != boundary
        ):
            del offsets[i + 1], merge_ranks[i]
            for j in range(max(i - 1, 0), min(i + 1, len(merge_ranks))):
                merge_ranks[j] = get_rank(data[offsets[j] : offsets[j + 2]], NO_RANK)
        if len(self.fitting) >= PAIR_CACHE_SIZE:
            self.fitting.clear()
        self.fitting[pair] = is_compatible = merge_ranks == (
            [NO_RANK] if boundary else []
        )
        return is_compatible


class _TokenDecoder:
    """Maps token ids to their bytes. Null and unknown ids map to null."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 2)],
            pa.binary(),
        )

    def __call__(self, ids: pa.Array) -> pa.Array:
        indices = ids.fill_null(-1).to_numpy().astype(np.uint64)
        return self.tokens.take(np.minimum(indices, len(self.tokens) - 1))

    def texts(self, id_lists: pa.Array) -> pa.Array:
        tokens = self(id_lists.flatten())
        row_offsets = _list_offsets(id_lists)
        has_unknown_id = (
            row_sums(tokens.is_null().to_numpy(zero_copy_only=False), row_offsets) > 0
        )
        data, token_offsets = flatten_binary(tokens.fill_null(b""))
        return pc.if_else(
            pc.or_(id_lists.is_null(), has_unknown_id),
            None,
            binary_array(data, token_offsets[row_offsets]),
        )


def _apply_edit(
    decoder: _TokenDecoder,
    table: PrefixTable,
    ids: pa.ListScalar,
    *edit_args: pa.Scalar,
) -> np.ndarray | None:
    if (
        not all(value.is_valid for value in (ids, *edit_args))
        or (tokens := decoder(ids.values)).null_count
    ):
        return None
    data, token_offsets = flatten_binary(tokens)
    start, stop, replacement = (value.as_py() for value in edit_args)
    start = min(max(start, 0), len(data))
    stop = min(max(stop, start), len(data))
    boundaries = find_word_boundaries(data)
    left = boundaries[boundaries < start].max(initial=0)
    right = boundaries[boundaries > stop].min(initial=len(data))
    edited_bytes = data[left:start].tobytes() + replacement + data[stop:right].tobytes()
    prefix_ids, _, suffix_ids = np.split(
        ids.values.to_numpy(), np.searchsorted(token_offsets, [left, right])
    )
    (edited_ids,) = table.encode([edited_bytes.decode(errors="replace")])
    return np.concatenate((prefix_ids, np.array(edited_ids, np.int32), suffix_ids))


def _list_offsets(lists: pa.Array) -> np.ndarray:
    return lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
