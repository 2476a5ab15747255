"""Test the sharded context tree against a sequential, bit-by-bit reference implementation."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from shoptrail.llm import queries
from shoptrail.llm.context_tree import Subtrees, build_top_levels
from shoptrail.llm.language_model import fit_language_model, score_texts
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    lower_ascii,
    generate_text,
    read_sample_rows,
    add_conflicting_columns,
)
from tests.support import assert_rows, to_tuples


def tokenize(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))


def compute_unigram_scores(train_texts, rows):
    counts = Counter(token for text in train_texts for token in [*tokenize(text), None])
    total = counts.total()
    for doc_id, text, *_ in rows:
        frequencies = [counts[token] for token in [*tokenize(text), None]]
        score = sum(
            math.log10((count + 1) / (total + len(counts) + 1)) for count in frequencies
        )
        yield doc_id, len(frequencies), sum(map(bool, frequencies)), total, score


class SequentialTree:
    """Reference implementation of context tree weighting.

    Each node stores its zero and one counts and its local, child and weighted log probabilities.
    """

    def __init__(self, depth, train_texts):
        self.depth, self.nodes = depth, {}
        for text in train_texts:
            for decision in self.decisions(text):
                self.nodes.update(self.after(*decision)[0])

    def decisions(self, text):
        data = ("\n" * self.depth + " ".join(tokenize(text)) + "\n").encode()
        for end in range(self.depth, len(data)):
            bits = f"{data[end]:08b}"
            for bit_index in range(8):
                yield data[end - self.depth : end], bits[:bit_index], int(
                    bits[bit_index]
                )

    def after(self, context, bit_prefix, bit):
        """Return the node updates for `bit` and its log probability, without modifying the tree."""
        updates, log_prob = {}, 0
        for start in range(self.depth + 1):
            key = context[start:], bit_prefix
            zeros, ones, local, children, previous = self.nodes.get(
                key, (0, 0, 0.0, 0.0, 0.0)
            )
            local += math.log(((ones if bit else zeros) + 0.5) / (zeros + ones + 1))
            children += log_prob
            weighted = np.logaddexp(local, children) - math.log(2) if start else local
            updates[key] = zeros + 1 - bit, ones + bit, local, children, weighted
            log_prob = weighted - previous
        return updates, log_prob

    def log10_probability(self, text):
        counts = Counter(self.decisions(text))
        return sum(
            n * self.after(*decision)[1] for decision, n in counts.items()
        ) / math.log(10)


@pytest.mark.parametrize(("depth", "shards"), [(2, 1), (4, 5), (6, 200)])
def test_scores_match_sequential_reference(spark, depth, shards):
    train_texts = [generate_text(seed, 25) for seed in range(12)] + [
        "ab " * 90,
        None,
        "ÉA éa\tEA",
    ] * 2
    model = fit_language_model(documents(spark, enumerate(train_texts)), depth, shards)
    texts = [
        train_texts[0],
        generate_text("new", 30),
        "ab ab\n\nAB 漢字 \x00",
        "",
        "zzz",
    ]
    scores = dict(
        to_tuples(
            score_texts(documents(spark, enumerate(texts)), model)["doc_id", "score"]
        )
    )
    tree = SequentialTree(depth, train_texts)
    assert scores == pytest.approx(
        dict(enumerate(map(tree.log10_probability, texts))), rel=1e-7
    )


def test_next_byte_probabilities_sum_to_one():
    samples = np.random.default_rng(0).integers(4, size=(900, 4))
    ngrams, counts = np.unique(samples, axis=0, return_counts=True)
    subtrees = Subtrees(ngrams @ 256 ** np.arange(4), counts, depth=3)
    top_levels = build_top_levels(subtrees.crown_sums())
    for context in (0x010203, 0x0102FF, 0x01FFFF, 0xFFFFFF):
        lengths = subtrees.code_lengths(np.arange(256) << 24 | context, top_levels)
        assert np.sum(2**-lengths) == pytest.approx(1)


def test_edge_case_documents_are_counted_and_scored_in_full(spark):
    input_df = add_conflicting_columns(
        documents(spark, EDGE_CASE_DOCUMENTS), "slab", "shard", "keys", "score"
    )
    scores = score_texts(input_df, fit_language_model(input_df)).toArrow()
    train_texts = [row[1] for row in EDGE_CASE_DOCUMENTS]
    assert_rows(
        scores.select(range(5)),
        list(compute_unigram_scores(train_texts, EDGE_CASE_DOCUMENTS)),
    )
    by_id = dict(to_tuples(scores.select(["doc_id", "score"])))
    assert (
        by_id[9001]
        == by_id[9002]
        == by_id[9003]
        > by_id[9004]
        > by_id[9006]
        > -math.inf
    )


def test_empty_model_scores_eight_bits_per_byte(spark):
    model = fit_language_model(documents(spark, []))
    assert score_texts(documents(spark, []), model).collect() == []
    assert_rows(
        score_texts(documents(spark, [(1, "ab c")]), model),
        [(1, 3, 0, 0, 0.0, -40 * math.log10(2), 8.0)],
    )


def test_job_excludes_held_out_fold_from_training_and_compresses_it(spark, sample_shop):
    rows = read_sample_rows(sample_shop, "documents", "doc_id", "text")
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    scores = queries.language_scores(spark, sample_shop).toArrow()
    train_texts = [text for doc_id, text in rows if doc_id not in held_out_ids]
    assert_rows(
        scores.select([0, 2, 3, 4, 5]), list(compute_unigram_scores(train_texts, rows))
    )

    held_out_pdf = scores.to_pandas().query("held_out").set_index("doc_id")
    assert set(held_out_pdf.index) == held_out_ids
    quality = dict(read_sample_rows(sample_shop, "labels", "doc_id", "quality"))
    median_bits_per_byte = held_out_pdf.bits_per_byte.groupby(quality).median()
    assert median_bits_per_byte[1] < 3
