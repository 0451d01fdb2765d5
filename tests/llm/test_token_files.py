"""Test lossless round trips and corruption detection for the range coder and token files."""

import zlib
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from goalpost.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, token_file_round_trip
from goalpost.llm.range_coder import (
    IDS_PER_BLOCK,
    CorruptBlockError,
    decode_blocks,
    encode_blocks,
)
from goalpost.llm.token_files import read_token_files, write_token_files
from goalpost.llm.tokenizing import JsonTokenizer
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    generate_text,
    load_texts,
)
from tests.support import (
    assert_same_rows,
    get_parquet_mtimes,
    get_data_dir,
    create_df,
    collect_rows,
)


def reference_layout(rows):
    """Return ``doc_id``, start offset, length and token IDs for (id, text) rows given in file order."""
    encoded = [
        [*ids, 1]
        for ids in reference_token_ids([text for _, text in rows], WORD_TOKENIZER)
    ]
    starts = accumulate(map(len, encoded), initial=0)
    return [
        (doc_id, start, len(ids), ids)
        for (doc_id, _), start, ids in zip(rows, starts, encoded)
    ]


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def named_tokenizer(request):
    return request.param, JsonTokenizer(request.param)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text() | st.text(" \n\t\r\x0b .,!'staAÉéß1́"), max_size=4))
def test_per_word_encoding_matches_full_text_encoding(named_tokenizer, texts):
    name, tokenizer = named_tokenizer
    assert tokenizer.encode(
        pa.array(texts, pa.string())
    ).to_pylist() == reference_token_ids(texts, name)


def test_encode_matches_reference_on_corpus_and_edge_cases(named_tokenizer):
    name, tokenizer = named_tokenizer
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *load_texts("sf0.001").values(),
        *("a" * n for n in range(80)),
    ]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == reference_token_ids(
        texts, name
    )


@pytest.fixture(scope="module")
def blocks():
    rng = np.random.default_rng(0)
    return [
        np.array([0]),
        np.array([2**24 - 1, 0, 255, 510]),
        np.full(IDS_PER_BLOCK, 7),
        rng.permutation(IDS_PER_BLOCK) * 1000,
        rng.zipf(1.5, IDS_PER_BLOCK - 1) % 50_000,
        rng.integers(0, 2, 1025),
        np.resize(rng.integers(0, 40, 150), IDS_PER_BLOCK),
    ]


def test_blocks_with_varied_distributions_round_trip(blocks):
    for block, decoded in zip(
        blocks, decode_blocks(encode_blocks(blocks)), strict=True
    ):
        assert decoded.tolist() == block.tolist()


def test_blocks_are_encoded_and_decoded_independently(blocks):
    encoded = encode_blocks(blocks)
    for index in (1, 4, 5):
        assert encode_blocks([blocks[index]]) == [encoded[index]]
        assert decode_blocks([encoded[index]])[0].tolist() == blocks[index].tolist()


@settings(max_examples=60, deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 5), min_size=1, max_size=90), min_size=1, max_size=5
    )
)
def test_short_blocks_round_trip_individually_and_batched(id_lists):
    encoded = encode_blocks([np.array(ids) for ids in id_lists])
    assert [block.tolist() for block in decode_blocks(encoded)] == id_lists
    assert encoded[0] == encode_blocks([np.array(id_lists[0])])[0]


def test_many_variable_length_blocks_round_trip():
    rng = np.random.default_rng(2)
    blocks = [
        rng.zipf(1.3, length) % 50_000 for length in rng.integers(1, IDS_PER_BLOCK, 300)
    ]
    for block, decoded in zip(
        blocks, decode_blocks(encode_blocks(blocks)), strict=True
    ):
        assert np.array_equal(decoded, block)


def test_each_context_order_improves_compression():
    rng = np.random.default_rng(1)
    uniform = rng.integers(0, 32, IDS_PER_BLOCK)
    skewed = np.minimum(rng.geometric(0.5, IDS_PER_BLOCK), 32)
    first_order = np.resize(rng.permutation(32), IDS_PER_BLOCK)
    # Each ID has several possible successors, but each pair of IDs has exactly one.
    second_order = np.resize(
        [i * step % 31 for step in (1, 2, 3, 5) for i in range(31)], IDS_PER_BLOCK
    )
    encoded = encode_blocks([uniform, skewed, first_order, second_order])
    bits_per_id = [8 * len(block) / IDS_PER_BLOCK for block in encoded]
    assert (
        5 < bits_per_id[0] < 5.3
        and bits_per_id[1] < 2.4
        and bits_per_id[2] < 0.3
        and bits_per_id[3] < 0.6
    )


def test_corrupt_or_truncated_block_raises():
    (encoded,) = encode_blocks([np.arange(30) % 7])
    for offset in range(len(encoded)):
        flipped = (
            encoded[:offset] + bytes([encoded[offset] ^ 4]) + encoded[offset + 1 :]
        )
        for corrupted in (flipped, encoded[:offset]):
            with pytest.raises(CorruptBlockError):
                decode_blocks([corrupted])


def test_edge_case_rows_round_trip_in_order_across_shards(spark, tmp_path):
    rows = [(None, "no id"), (-5, "twice"), (-5, "twice"), (-4, "yet another")]
    rows += enumerate(
        [
            *EDGE_CASE_TEXTS,
            generate_text(120_000, 0),
            *(generate_text(40, seed) for seed in range(40)),
        ]
    )
    docs = create_df(spark, "doc_id long, text string", rows[::-1]).selectExpr(
        "*", "1 AS start"
    )
    path = str(tmp_path / "tokens")
    tokenizer = JsonTokenizer(WORD_TOKENIZER)
    manifest = write_token_files(
        docs, path, tokenizer, end_id=1, shard_text_bytes=300_000
    )

    expected = reference_layout(rows)
    assert_same_rows(read_token_files(spark, path), expected)
    assert_same_rows(read_token_files(spark, path, between=(-5, 1)), expected[1:6])
    assert manifest["n_ids"] == sum(row[2] for row in expected)
    shards = [
        pq.read_table(file)["doc_ids"].to_pylist() for file in get_parquet_mtimes(path)
    ]
    assert len(shards) > 1 and sum(sum(shards, []), []) == [
        doc_id for doc_id, _ in rows
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(docs, path, tokenizer, end_id=1)


def test_rows_with_duplicate_doc_id_are_distributed_across_shards(spark, tmp_path):
    docs = create_df(
        spark,
        "doc_id long, text string",
        [(7, generate_text(20, seed)) for seed in range(90)],
    )
    manifest = write_token_files(
        docs, str(tmp_path), JsonTokenizer(WORD_TOKENIZER), 1, 4000
    )
    spans = sorted(
        collect_rows(read_token_files(spark, str(tmp_path)), "start", "n_tokens")
    )
    assert len(manifest["shard_starts"]) == 3 and len(spans) == 90
    assert all(
        start + length == next_start
        for (start, length), (next_start, _) in pairwise(spans)
    )


def test_empty_input_writes_empty_dataset(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path), JsonTokenizer(WORD_TOKENIZER), end_id=1
    )
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_query_checksums_match_reference_token_ids(spark):
    rows = reference_layout(sorted(load_texts("sf0.001").items()))
    expected = [(*row[:3], zlib.crc32(np.array(row[3], "<u4"))) for row in rows]
    assert_same_rows(token_file_round_trip(spark, get_data_dir("sf0.001")), expected)
