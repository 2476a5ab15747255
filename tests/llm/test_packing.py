"""Test that sequence packing preserves all tokens, respects capacity and needs little padding."""

import json
import math
import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shoptrail.llm import queries
from shoptrail.llm.packing import (
    assemble_sequences,
    best_fit,
    tokenize_into_segments,
    pack_segments,
)
from shoptrail.llm.tokenization import BatchEncoder
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    read_sample_rows,
    table,
    add_conflicting_columns,
)
from tests.support import assert_rows, to_tuples

SNIPPETS = [
    *" \n\t\r\x0b\x1c\x85\xa0 ᠎    　",
    *"aZ7é×漢🍵.,;:!?'-_\x00",
    *["  ", "'s", "'ll", " the", "<|endoftext|>"],
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def tokenizer(tokenizer_file):
    return Tokenizer.from_file(tokenizer_file)


@pytest.fixture(scope="module")
def encoder(tokenizer_file):
    return BatchEncoder(Path(tokenizer_file).read_text())


def expected_pieces(tokenizer, rows, capacity):
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            yield doc_id, index, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def count_sequences(packed, capacity):
    """Return the sequence count, asserting that each sequence is contiguous and within capacity."""
    sequence_lengths = defaultdict(int)
    placements = packed.select(["sequence_id", "offset", "length"])
    for sequence_id, offset, length in sorted(to_tuples(placements)):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def assert_encodes_like(encoder, tokenizer, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(SNIPPETS), max_size=25).map("".join), min_size=1)
)
def test_per_word_encoding_matches_tokenizer(encoder, tokenizer, texts):
    assert_encodes_like(encoder, tokenizer, texts)


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(tokenizer_file):
    config = json.loads(Path(tokenizer_file).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    config_json = json.dumps(config)
    assert_encodes_like(
        BatchEncoder(config_json), Tokenizer.from_str(config_json), ["a, b.\nc", ""]
    )


def test_best_fit_selects_fullest_bin_that_fits():
    bins, offsets = best_fit(np.array([6, 7, 8, 3, 2, 4, 1]), 10)
    assert bins.tolist() == [0, 1, 2, 1, 2, 0, 3]
    assert offsets.tolist() == [0, 0, 0, 7, 8, 6, 0]


def test_edge_case_documents_round_trip_through_packing(
    spark, tokenizer, tokenizer_file
):
    rows = EDGE_CASE_DOCUMENTS + [
        (count, " a" * count) for count in (62, 63, 64, 127, 128)
    ]
    expected = list(expected_pieces(tokenizer, rows, 64))
    segments_df = tokenize_into_segments(
        add_conflicting_columns(documents(spark, rows), "ids", "piece"),
        tokenizer_file,
        64,
    )
    input_df = add_conflicting_columns(
        segments_df, "item", "bin", "group", "offset", "sequence_id"
    )
    packed_df = pack_segments(input_df, 64, group_items=300, fan_in=3)
    assert_rows(packed_df.select(*segments_df.columns), expected)
    count_sequences(packed_df, 64)

    unpacked = Counter(
        (doc_id, ids[4 * start : 4 * end])
        for _, ids, doc_ids, offsets in to_tuples(assemble_sequences(packed_df))
        for doc_id, start, end in zip(doc_ids, offsets, [*offsets[1:], 64])
    )
    assert unpacked == Counter((segment[0], segment[-1]) for segment in expected)


def test_tree_merge_consolidates_underfilled_sequences(spark):
    lengths = [(random.Random(seed).randrange(1, 30),) for seed in range(800)]
    packed_df = pack_segments(
        table(spark, lengths, "length long"), group_items=20, fan_in=4
    )
    # Without merging, each of the 40 groups would fill only about a third of a sequence.
    assert count_sequences(packed_df, 1024) <= 1.3 * math.ceil(
        sum(n for (n,) in lengths) / 1024
    )


def test_segments_over_half_capacity_get_separate_sequences(spark):
    packed_df = pack_segments(
        table(spark, [(600,)] * 50, "length long"), group_items=10, fan_in=8
    )
    assert count_sequences(packed_df, 1024) == 50


@pytest.mark.parametrize("length", [None, 0, 1025])
def test_rejects_invalid_segment_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_segments(table(spark, [(5,), (length,)], "length long"))


def test_empty_input_returns_no_segments(spark):
    assert queries.build_packing_manifest(documents(spark, [])).collect() == []


def test_job_sequence_count_is_within_one_percent_of_lower_bound(
    spark, sample_shop, tokenizer
):
    rows = read_sample_rows(sample_shop, "documents", "doc_id", "text")
    segments = expected_pieces(tokenizer, rows, 1024)
    expected = [(*segment, zlib.crc32(ids)) for *segment, ids in segments]
    packed = queries.packed_pieces(spark, sample_shop).toArrow()
    assert_rows(packed.drop_columns(["sequence_id", "offset"]), expected)
    assert (
        count_sequences(packed, 1024)
        <= 1.01 * sum(segment[3] for segment in expected) / 1024
    )
