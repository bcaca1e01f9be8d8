import itertools
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from barcast.llm import queries
from barcast.llm.token_files import (
    TokenEncoder,
    TokenShard,
    read_token_files,
    write_token_files,
)
from tests.llm.prose import (
    make_documents_df,
    make_edge_case_documents,
    ordered,
    generate_text,
)


def reference_token_stream(rows, tokenizer_path: str, end_id: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, (row[1] or "").encode())
    )
    sequences = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for _, text in rows
    ]
    offsets = itertools.accumulate(map(len, sequences), initial=0)
    return [
        (row[0], offset, len(token_ids), token_ids)
        for row, offset, token_ids in zip(rows, offsets, sequences)
    ]


@pytest.mark.parametrize(
    ("name", "end_id", "word_by_word", "dtype"),
    [
        ("word_bpe_49k.json", 2, True, "<u2"),
        ("byte_bpe_50k.json", 70_000, False, "<u4"),
    ],
)
def test_round_trip_preserves_token_order(
    spark, tmp_path, tokenizer_dir, name, end_id, word_by_word, dtype
):
    rows = [
        (doc_id, generate_text(doc_id, doc_id % 50)) for doc_id in range(300, -300, -3)
    ]
    rows += [
        *make_edge_case_documents(),
        (1, "A<|endoftext|> b \u0301e\u0301 ΟΔΟΣ\n's"),
    ]
    tokenizer_path = f"{tokenizer_dir}/{name}"
    output_dir = str(tmp_path / "token files")
    encoder = TokenEncoder.from_file(tokenizer_path, end_id, word_by_word)
    manifest = (
        write_token_files(
            make_documents_df(spark, rows), output_dir, encoder, shard_tokens=500
        )
        .orderBy("name")
        .collect()
    )
    expected = reference_token_stream(rows, tokenizer_path, end_id)
    assert [
        tuple(row)
        for row in read_token_files(spark, output_dir).orderBy("start").collect()
    ] == expected

    assert len(manifest) > 8
    stored_tokens = np.concatenate(
        [
            np.memmap(f"{output_dir}/{shard.name}.tokens", dtype, "r")
            for shard in manifest
        ]
    )
    assert stored_tokens.tolist() == [
        token_id for row in expected for token_id in row[3]
    ]
    offsets = [
        shard.base + np.fromfile(f"{output_dir}/{shard.name}.offsets", "<u8")[:-1]
        for shard in manifest
    ]
    assert np.concatenate(offsets).tolist() == [row[1] for row in expected]
    assert (
        TokenShard(output_dir, manifest[0].asDict()).tokens(1, 2).tolist()
        == expected[1][3]
    )


def test_writes_empty_input_and_rejects_overwrite(spark, tmp_path, tokenizer_dir):
    encoder = TokenEncoder.from_file(f"{tokenizer_dir}/word_bpe_49k.json", 2)
    write_token_files(make_documents_df(spark, []), str(tmp_path), encoder)
    assert read_token_files(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_token_files(make_documents_df(spark, [(1, "x")]), str(tmp_path), encoder)


def test_sample_corpus(spark, medium_dir, tokenizer_dir, corpus):
    stream = reference_token_stream(corpus, f"{tokenizer_dir}/word_bpe_49k.json", 2)
    expected = [(*row[:3], zlib.crc32(np.array(row[3], "<u4"))) for row in stream]
    assert ordered(queries.token_file_index(spark, medium_dir).collect()) == ordered(
        expected
    )
