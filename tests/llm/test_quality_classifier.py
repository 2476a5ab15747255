"""Test the byte-level classifier's gradients, full-text coverage and held-out accuracy."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shoptrail.llm import quality_classifier, queries
from shoptrail.llm.batches import flatten_bytes
from shoptrail.llm.byte_network import (
    FILTER_WIDTH,
    ByteNetwork,
    count_chunks,
    extract_chunks,
)
from shoptrail.llm.quality_classifier import (
    fit_classifier,
    filter_by_score,
    score_documents,
)
from tests.llm.support import (
    LABEL_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    read_sample_rows,
    table,
    add_conflicting_columns,
)
from tests.support import assert_rows, to_multiset, to_tuples


def chunk_texts(texts):
    data, offsets = flatten_bytes(pa.array(texts))
    counts = count_chunks(np.diff(offsets))
    return extract_chunks(data, offsets, counts), counts


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


@pytest.mark.parametrize("length", [6, 255, 256, 257, 507, 508, 5000])
def test_chunks_cover_every_sliding_window(length):
    def get_windows(data):
        return {
            bytes(data[n : n + FILTER_WIDTH])
            for n in range(len(data) - FILTER_WIDTH + 1)
        }

    text = np.random.default_rng(length).bytes(length)
    chunks, _ = chunk_texts([text])
    assert get_windows(text) <= set().union(*map(get_windows, chunks))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork.untrained(0.5, rng)
    network.output_weights += rng.normal(0, 1, network.output_weights.shape)
    chunks, counts = chunk_texts([generate_text(1, 100), generate_text(2, 5), ""])
    labels = np.array([1.0, 0.0, 1.0])

    def compute_loss(name, delta):
        perturbed = ByteNetwork(
            **vars(network) | {name: getattr(network, name) + delta}
        )
        return -np.log(abs(1 - labels - perturbed.probabilities(chunks, counts))).mean()

    for name, gradient in network.gradients(chunks, counts, labels).items():
        delta = 1e-4 * gradient / abs(gradient).max()
        central_difference = (
            compute_loss(name, delta) - compute_loss(name, -delta)
        ) / 2
        assert central_difference == pytest.approx((gradient * delta).sum(), rel=0.01)


@pytest.fixture(scope="module")
def network(spark):
    """Train a classifier to reject texts containing a synthetic spam phrase at any position."""
    rows = [
        (n, f"{generate_text(n, n % 80)} {'$$ WIN $$' * (n % 2)} {generate_text(-n)}")
        for n in range(300)
    ]
    labels = [(n, 1 - n % 2) for n in range(300)] + [
        (None, 0),
        (0, None),
        (2, 1),
        (9001, 0),
    ]
    return fit_classifier(
        documents(spark, rows + EDGE_CASE_DOCUMENTS), table(spark, labels, LABEL_SCHEMA)
    )


def test_detects_spam_at_end_of_long_text(spark, network):
    rows = [
        (1, generate_text("long", 5000)),
        (2, generate_text("long", 5000) + " $$ WIN $$"),
    ]
    scores = dict(to_tuples(score_documents(documents(spark, rows), network)))
    assert scores[1] > 0.7 > scores[2]


def test_learns_single_spam_phrase_from_long_training_texts(spark):
    def make_text(n):
        # The spam phrase is synthetic test data.
        clean = generate_text(n // 2, 2000).encode("ascii", "ignore").decode()[:8000]
        return clean[:380] + "$$ WIN $$" + clean[389:] if n % 2 else clean

    rows = [(n, make_text(n)) for n in range(120)]
    labels = [(n, 1 - n % 2) for n in range(120)]
    model = fit_classifier(documents(spark, rows), table(spark, labels, LABEL_SCHEMA))
    scores = model.probabilities(*chunk_texts([make_text(n) for n in range(200, 220)]))
    assert scores[::2].min() > 0.7 > scores[1::2].max()


def test_training_set_contains_each_sampled_text_once_without_truncation(
    spark, monkeypatch
):
    monkeypatch.setattr(
        quality_classifier, "train_network", lambda texts, labels, steps: texts
    )
    monkeypatch.setattr(quality_classifier, "FETCH_BYTES", 50_000, raising=False)
    labels_df = table(spark, [(row[0], 1) for row in EDGE_CASE_DOCUMENTS], LABEL_SCHEMA)
    texts = fit_classifier(documents(spark, EDGE_CASE_DOCUMENTS), labels_df)
    examples = {row[:2] for row in EDGE_CASE_DOCUMENTS if row[0] is not None}
    expected = [chunk_texts([text or ""])[0].tobytes() for _, text in examples]
    assert sorted(zlib.crc32(text.tobytes()) for text in texts) == sorted(
        map(zlib.crc32, expected)
    )


def test_edge_case_scores_depend_only_on_document_text(spark, network):
    input_df = add_conflicting_columns(
        documents(spark, EDGE_CASE_DOCUMENTS), "score", "label", "chunks"
    )
    scores_df = score_documents(input_df, network)
    expected = [
        (row[0], network.probabilities(*chunk_texts([row[1] or ""]))[0])
        for row in EDGE_CASE_DOCUMENTS
    ]
    assert_rows(scores_df, [(doc_id, float(score)) for doc_id, score in expected])
    assert all(0 <= score <= 1 for _, score in expected)

    filtered_df = filter_by_score(input_df, network)
    assert filtered_df.columns == input_df.columns
    assert to_multiset(filtered_df.select("doc_id")) == to_multiset(
        scores_df.filter("score >= 0.7").select("doc_id")
    )


def test_untrained_classifier_accepts_all_documents(spark):
    untrained = fit_classifier(documents(spark, []), table(spark, [], LABEL_SCHEMA))
    assert score_documents(documents(spark, []), untrained).collect() == []
    assert_rows(score_documents(documents(spark, [(1, "text")]), untrained), [(1, 0.8)])


def test_job_is_accurate_on_held_out_data_without_label_leakage(
    spark, sample_shop, tmp_path
):
    quality = dict(read_sample_rows(sample_shop, "labels", "doc_id", "quality"))
    rows = to_tuples(queries.quality_scores(spark, sample_shop))
    assert all(
        row[1] == is_held_out(row[0]) and row[3] == (row[2] >= 0.7) for row in rows
    )
    is_correct = [
        row[3] == quality[row[0]] for row in rows if row[1] and row[0] in quality
    ]
    assert np.mean(is_correct) >= 0.95

    flipped_labels = [label ^ is_held_out(doc_id) for doc_id, label in quality.items()]
    labels = pa.table({"doc_id": list(quality), "quality": flipped_labels})
    pq.write_table(labels, tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_shop}/documents.parquet")
    assert_rows(queries.quality_scores(spark, str(tmp_path)), rows)
