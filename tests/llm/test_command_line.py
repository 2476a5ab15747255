"""Tests for running the corpus jobs from the command line."""

import json

import pyarrow.parquet as pq

from shoptrail.llm.__main__ import main
from tests.llm.support import read_sample_rows


def run(job_name, data_dir, output_dir):
    main([job_name, "--data-dir", data_dir, "--output", str(output_dir / job_name)])
    return pq.read_table(output_dir / job_name).to_pylist()


def test_training_sequences_include_every_document(spark, sample_shop, tmp_path):
    sequences = run("training_sequences", sample_shop, tmp_path)
    assert max(len(sequence["ids"]) for sequence in sequences) == 4 * 1024
    packed_doc_ids = {
        (doc_id,) for sequence in sequences for doc_id in sequence["doc_ids"]
    }
    assert packed_doc_ids == set(read_sample_rows(sample_shop, "documents", "doc_id"))


def test_chats_without_tools_round_trip(spark, sample_shop, tmp_path):
    actual_turns = [
        (record["conv_id"], turn, message["role"], message["content"])
        for record in run("formatted_chats", sample_shop, tmp_path)
        for turn, message in enumerate(
            json.loads(record["messages"]), record["first_turn"]
        )
    ]
    expected_turns = read_sample_rows(
        sample_shop, "conversations", "conv_id", "turn", "role", "text"
    )
    assert sorted(actual_turns) == sorted(expected_turns)
