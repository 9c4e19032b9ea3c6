import zlib
from collections import defaultdict
from functools import cache
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from scenelake.llm import queries
from scenelake.llm.arrays import TextBlock
from scenelake.llm.packing import (
    SequenceLimits,
    build_sequences,
    pack_bins,
    pack_examples,
)
from scenelake.llm.tokenization import TOKENIZER, Encoder, tokenize_and_chunk
from scenelake.llm.vocabularies import read_vocabulary
from scenelake.llm.word_cache import EncodedBatch, WordCache
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_column,
    with_clashing_columns,
)

FRAGMENTS = [
    *"aZ9.,'!\x00\x0b\x1c\x85 \ń Σİé🛰",
    "'s",
    "'LL",
    "word",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@cache
def tokenizer(name=TOKENIZER):
    return Tokenizer.from_str(read_vocabulary(None, name))


@cache
def encoder(name=TOKENIZER):
    return Encoder(read_vocabulary(None, name))


def encode_document(text):
    return [
        *tokenizer().encode(text or "", add_special_tokens=False).ids,
        queries.END_OF_DOCUMENT,
    ]


def group_by_sequence(packed_rows):
    """Group rows by sequence in offset order, asserting that the offsets are contiguous."""
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: (row["offset"], row["length"] or 0)):
        assert row["offset"] == sum(
            previous["length"] or 0 for previous in sequences[row["sequence_id"]]
        )
        sequences[row["sequence_id"]].append(row)
    return list(sequences.values())


def assert_pieces_cover_tokens_once(chunks, texts):
    expected = [np.array(encode_document(text), "<u4") for text in texts]
    next_offsets = [0] * len(texts)
    for chunk in sorted(chunks, key=lambda chunk: chunk["start"]):
        doc_id = chunk["doc_id"]
        start = chunk["start"]
        length = chunk["length"]
        assert (start, chunk["doc_tokens"]) == (
            next_offsets[doc_id],
            len(expected[doc_id]),
        )
        assert chunk["ids_crc32"] == zlib.crc32(
            expected[doc_id][start : start + length]
        )
        next_offsets[doc_id] += length
    assert next_offsets == list(map(len, expected))


@pytest.mark.parametrize(
    ("name", "by_word"), [(TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_encoder_matches_reference_tokenizer(name, by_word, texts):
    expected = [
        encoding.ids
        for encoding in tokenizer(name).encode_batch(texts, add_special_tokens=False)
    ]
    counts, ids = encoder(name).encode(pa.array(texts))
    assert (counts.tolist(), ids.tolist()) == (
        list(map(len, expected)),
        sum(expected, []),
    )
    assert encoder(name).by_word == by_word


def test_word_cache_is_correct_after_eviction():
    word_cache, cache_misses = WordCache(slots=64), []

    def encode_as_bytes(words):
        cache_misses.extend(words.to_pylist())
        encoded = [word.encode() for word in words.to_pylist()]
        return EncodedBatch(
            np.array(list(map(len, encoded)), np.int64),
            np.frombuffer(b"".join(encoded), np.uint8),
        )

    for text in (
        "to be or not to be",
        "not to be",
        generate_text(2000, seed=1),
        "x" * 1000,
        "",
    ):
        batch = word_cache.look_up(
            TextBlock.of(pa.array([text])).words(), encode_as_bytes
        )
        assert batch.ids.tolist() == list(text.replace(" ", "").encode())
    assert cache_misses[:4] == ["to", "be", "or", "not"] and cache_misses[
        4
    ] == generate_text(1, seed=1)


def test_pack_bins_selects_item_best_aligned_with_remaining_capacity():
    demands = np.array([[8, 1], [7, 1], [2, 1], [2, 9], [3, 8]]).T
    assert list(pack_bins(demands, [10, 10])) == [[4, 1], [3, 0], [2]]
    with pytest.raises(ValueError, match="does not fit"):
        list(pack_bins(demands, [10, 8]))


def test_instruction_data_is_packed_tightly_within_all_three_limits(spark):
    rng = Random(2)
    limits = SequenceLimits(tokens=1000, segments=8, loss_tokens=400)
    rows = [
        (n, length := rng.randint(5, 300), rng.randint(0, length)) for n in range(1500)
    ]
    examples = with_clashing_columns(
        spark.createDataFrame(rows, "example long, length long, answer long")
    )
    packed_a, packed_b = (
        pack_examples(
            examples.repartition(n), ["example"], limits, "answer", 500
        ).collect()
        for n in (1, 7)
    )
    assert (
        sorted(packed_a) == sorted(packed_b)
        and sorted(row[:3] for row in packed_a) == rows
    )
    loads = np.array(
        [
            np.sum([(r["length"], 1, r["answer"]) for r in sequence], axis=0)
            for sequence in group_by_sequence(packed_a)
        ]
    )
    assert (loads <= limits).all() and (loads.mean(axis=0) / limits).max() > 0.92


def test_skewed_key_is_split_across_pools(spark):
    rows = [(None, None), *[(0, 10)] * 200, *((n, 10) for n in range(1, 400))]
    packed = pack_examples(
        spark.createDataFrame(rows, "key long, length long"), ["key"], pool_examples=50
    ).collect()
    assert len(packed) == len(rows) and max(map(len, group_by_sequence(packed))) < 100


def test_edge_case_and_long_texts_are_chunked_and_packed_without_token_loss(spark):
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT, "a " * 4095, "a " * 4096]
    chunks = queries.build_sequence_layout(
        with_clashing_columns(documents(spark, texts))
    ).collect()
    assert_pieces_cover_tokens_once(chunks, texts)
    assert (
        max(sum(row["length"] for row in rows) for rows in group_by_sequence(chunks))
        == 4096
    )


def test_sequences_contain_token_ids_and_are_padded_unless_length_is_power_of_two(
    spark,
):
    docs = documents(
        spark, ["a b c d e f g", "a b c d e f g", "h i j k l m n o"], ids=[1, 1, None]
    )
    packed = pack_examples(
        tokenize_and_chunk(docs, 12, queries.END_OF_DOCUMENT),
        ["doc_id", "start"],
        SequenceLimits(tokens=12),
    )
    sequences = [
        np.frombuffer(row["ids"], "<u4").tolist()
        for row in build_sequences(packed, 12, pad_id=0).collect()
    ]
    assert sorted(sequences) == [encode_document("a b c d e f g")] * 2 + [
        encode_document("h i j k l m n o") + [0] * 3
    ]


def test_empty_table_returns_no_rows(spark):
    assert queries.build_sequence_layout(documents(spark, [])).collect() == []


def test_sample_documents_pack_with_under_one_percent_padding(spark, sample_dir):
    chunks = queries.packed_sequences(spark, sample_dir).collect()
    assert_pieces_cover_tokens_once(
        chunks, read_sample_column(sample_dir, "documents", "text")
    )
    assert sum(chunk["length"] for chunk in chunks) > 0.99 * 4096 * len(
        group_by_sequence(chunks)
    )
