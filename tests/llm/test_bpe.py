import hashlib
import random
from itertools import batched

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from barcast.llm import queries, words
from barcast.llm.arrays import list_array
from barcast.llm.bpe import PRETOKENIZE_REGEX, BytePairEncoding, PrefixTable
from tests.llm.prose import (
    make_documents_df,
    make_edge_case_documents,
    ordered,
    generate_text,
)

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
TEXT_FRAGMENTS = [" ", "  ", "\n", "\r", "\u00a0", "\u3000", "\u2028", "\x85", "\x1c"]
TEXT_FRAGMENTS += ["'s", ",", "'", "é", "à", "the", "7", ".", "東"]


def make_tiktoken_encoding(ranks) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "yardstick",
        pat_str=PRETOKENIZER_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


@pytest.fixture(scope="module")
def encoding(tokenizer_dir) -> BytePairEncoding:
    return queries.load_byte_encoding(tokenizer_dir)


@pytest.fixture(scope="module")
def yardstick(encoding):
    return make_tiktoken_encoding(encoding.ranks).encode_ordinary


@pytest.fixture(scope="module")
def memo(encoding) -> words.CachedWordMapper:
    return words.CachedWordMapper(PrefixTable(encoding.ranks).encode, pa.int32())


@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)
        | st.text(st.characters(max_codepoint=0x7FF))
    )
)
@settings(deadline=None, max_examples=400)
def test_cached_word_encoding_matches_tiktoken(memo, yardstick, texts):
    actual = list_array(*memo(pa.array([text.encode() for text in texts], pa.binary())))
    assert actual.to_pylist() == [yardstick(text) for text in texts]


@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.lists(st.text("ab", max_size=25)),
)
@settings(deadline=None, max_examples=150)
def test_encoding_with_arbitrary_ranks_matches_tiktoken(tokens, texts):
    ranks = SINGLE_BYTE_RANKS | {
        token.encode(): rank for rank, token in enumerate(tokens, 256)
    }
    assert PrefixTable(ranks).encode(texts) == [
        make_tiktoken_encoding(ranks).encode_ordinary(text) for text in texts
    ]


def test_pretokenization_matches_tiktoken_for_every_code_point():
    # Every byte can merge with an adjacent context byte, so a merge shows that both are in the same pre-token.
    context_bytes = b"a1!' "
    pairs = [
        bytes(pair)
        for byte in range(256)
        for other in context_bytes
        for pair in ((byte, other), (other, byte))
    ]
    reference = make_tiktoken_encoding(
        SINGLE_BYTE_RANKS
        | {pair: rank for rank, pair in enumerate(dict.fromkeys(pairs), 256)}
    )
    nul_delimited = tiktoken.Encoding(
        "uncut",
        pat_str="[^\0]+",
        mergeable_ranks=reference._mergeable_ranks,
        special_tokens={},
    )
    for chars in batched(
        (
            chr(code_point)
            for code_point in range(1, 0x110000)
            if not 0xD800 <= code_point < 0xE000
        ),
        4096,
    ):
        text = "".join(f"a{char}'s 1{char}!  {char} " for char in chars)
        assert nul_delimited.encode_ordinary(
            "\0".join(PRETOKENIZE_REGEX.findall(text))
        ) == reference.encode_ordinary(text), ascii(chars[0])


def test_letter_from_newer_unicode_version_matches_tiktoken(encoding, yardstick):
    assert PrefixTable(encoding.ranks).encode(["a\u0558's"]) == [yardstick("a\u0558's")]


def test_append_preserves_existing_prefix_table_entries(encoding, yardstick):
    table = PrefixTable(encoding.ranks)
    text = "donaudampfschifffahrtsgesellschaftskapitaen"
    for length, char in enumerate(text, 1):
        previous_entries = list(table.last)
        table.append(char.encode())
        assert table.last[:-1] == previous_entries and table.ids() == yardstick(
            text[:length]
        )


def test_cache_eviction_bounds_size_and_preserves_results(monkeypatch):
    monkeypatch.setattr(words, "MEMO_WORDS", 20)
    length_mapper = words.CachedWordMapper(
        lambda batch: [[len(word.strip())] for word in batch], pa.int32()
    )
    for text in (generate_text(seed, 30) for seed in range(10)):
        assert length_mapper(pa.array([text.encode()]))[0].tolist() == [
            len(word) for word in text.split()
        ]
        assert len(length_mapper.words) <= 50


def test_edge_case_documents_round_trip(spark, encoding, yardstick):
    rows = [
        *make_edge_case_documents(),
        (1, "<|endoftext|>"),
        (2, " " * 500 + "\n" * 40),
    ]
    encoded_df = make_documents_df(spark, rows).select(
        "doc_id", encoding.encode().alias("ids")
    )
    actual = encoded_df.withColumn("decoded", encoding.decode("ids")).collect()
    assert ordered(actual) == ordered(
        (doc_id, yardstick(text or ""), (text or "").encode()) for doc_id, text in rows
    )
    round_trip_df = make_documents_df(spark, rows).select(
        "doc_id", encoding.round_trip().alias("both")
    )
    assert ordered(round_trip_df.select("doc_id", "both.*").collect()) == ordered(
        actual
    )
    assert (
        make_documents_df(spark, [])
        .select(encoding.decode(encoding.encode()))
        .collect()
        == []
    )


def test_unknown_ids_decode_to_null(spark, encoding):
    ids_df = spark.createDataFrame(
        [(None,), ([1, None],), ([-1],), ([10**6],), ([],)], "ids array<int>"
    ).coalesce(1)
    assert [row[0] for row in ids_df.select(encoding.decode("ids")).collect()] == [
        None
    ] * 4 + [b""]


def test_edit_and_append_match_full_reencoding(spark, encoding, yardstick):
    rng = random.Random(0)
    rows = [(None, 0, 0, "x"), ([1], 0, 0, None)]
    expected = [(None, None)] * 2
    for _ in range(400):
        parts = (
            rng.choices(TEXT_FRAGMENTS + [" word"] * 5, k=rng.randrange(7))
            for _ in range(4)
        )
        prefix, deleted, suffix, inserted = map("".join, parts)
        rows.append(
            (
                yardstick(prefix + deleted + suffix),
                len(prefix.encode()),
                len((prefix + deleted).encode()),
                inserted,
            )
        )
        expected.append(
            (
                yardstick(prefix + inserted + suffix),
                yardstick(prefix + deleted + suffix + inserted),
            )
        )
    edits_df = spark.createDataFrame(
        rows, "ids array<int>, start int, stop int, new string"
    ).coalesce(1)
    actual = edits_df.select(
        encoding.edit("ids", "start", "stop", "new"), encoding.append("ids", "new")
    ).collect()
    assert [tuple(row) for row in actual] == expected


def test_rejects_vocabulary_missing_single_byte_tokens():
    with pytest.raises(ValueError, match="256"):
        BytePairEncoding({b"a": 0})


def test_sample_corpus_digests_match_tiktoken(spark, medium_dir, corpus, yardstick):
    def compute_digests(doc_id, text):
        ids = yardstick(text)
        serialized_ids = ",".join(map(str, ids))
        return (
            doc_id,
            len(ids),
            *(
                hashlib.sha256(part.encode()).hexdigest()
                for part in (serialized_ids, text)
            ),
        )

    assert ordered(queries.byte_token_digests(spark, medium_dir).collect()) == ordered(
        compute_digests(*row) for row in corpus
    )
