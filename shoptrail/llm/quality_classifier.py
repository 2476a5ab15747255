"""Document quality scoring with a byte-level convolutional network.

The network is trained on a bounded sample of labelled documents and then applied to the full text
of every document, in one pass without a shuffle. The text is its only input.
"""

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    md5,
    monotonically_increasing_id,
    octet_length,
    xxhash64,
)

from shoptrail.llm.batches import flatten_bytes, lengths_to_offsets, split_batches
from shoptrail.llm.byte_network import (
    CHUNK_BYTES,
    ByteNetwork,
    count_chunks,
    extract_chunks,
    train_network,
)
from shoptrail.llm.frames import (
    get_consistent_labels,
    doc_id,
    propagate_import_path,
    text_or_empty,
)
from shoptrail.sources.scratch import materialize

ACCEPTED_FROM = 0.7
# Approximate number of bytes of training text fetched to the driver at a time.
FETCH_BYTES = 16 << 20


def fit_classifier(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_examples: int = 8192,
    steps: int = 400,
) -> ByteNetwork:
    """Train a binary classifier on documents labelled 0 or 1.

    Samples up to `max_examples` labelled rows by a hash of their id. Each text is used in full,
    split into the same overlapping chunks as for scoring. Chunks are spilled to a temporary file,
    so only one training step's texts need to fit in memory. Null and conflicting labels are
    excluded. With no training examples, every text scores 0.8.
    """
    id_hash = xxhash64("doc_id")
    matched_labels = get_consistent_labels(labels, label_column).join(
        documents.select(doc_id()), "doc_id", "semi"
    )
    sample = matched_labels.orderBy(id_hash, "doc_id").limit(max_examples)
    labelled = documents.select(doc_id(), text_or_empty()).join(
        broadcast(sample), "doc_id"
    )
    examples = materialize(
        labelled.withColumn("row_id", monotonically_increasing_id()), "training_texts"
    )
    training_rows = (
        examples.groupBy("doc_id", "label", md5("text").alias("digest"))
        .agg(F.min("row_id").alias("row_id"), F.max(octet_length("text")).alias("size"))
        .orderBy(id_hash, "doc_id", "digest")
        .limit(max_examples)
        .collect()
    )
    if not training_rows:
        return train_network([], np.empty(0), steps)

    sizes = np.array([row.size for row in training_rows])
    chunk_counts = count_chunks(sizes)
    with tempfile.TemporaryFile() as spill_file:
        chunks = np.memmap(
            spill_file, np.uint8, "w+", shape=(chunk_counts.sum(), CHUNK_BYTES)
        )
        texts = np.split(np.asarray(chunks), lengths_to_offsets(chunk_counts)[1:-1])
        for index, text in _fetch_examples(
            examples, [row.row_id for row in training_rows], sizes
        ):
            data = np.frombuffer(text, np.uint8)
            texts[index][:] = extract_chunks(
                data, lengths_to_offsets(sizes[[index]]), chunk_counts[[index]]
            )
        return train_network(
            texts, np.array([row.label for row in training_rows], float), steps
        )


def score_documents(documents: DataFrame, network: ByteNetwork) -> DataFrame:
    """Return `doc_id` and `score`, the probability of label 1, for each input row.

    Texts are scored without truncation, and identical texts get the same score. A null text is
    treated as empty and scored as one chunk of padding. Null and duplicate ids pass through. Other
    columns are ignored. Empty input gives empty output.
    """
    propagate_import_path(documents.sparkSession)
    return documents.select(doc_id(), _score_column(network).alias("score"))


def filter_by_score(
    documents: DataFrame, network: ByteNetwork, threshold: float = ACCEPTED_FROM
) -> DataFrame:
    """Keep the rows that score at least `threshold`, with all their columns."""
    propagate_import_path(documents.sparkSession)
    return documents.filter(_score_column(network) >= threshold)


def _score_column(network: ByteNetwork) -> Column:
    @arrow_udf("double")
    def quality_score(texts: pa.Array) -> pa.Array:
        scores = [np.empty(0)]
        for batch in split_batches([pa.record_batch({"text": texts})]):
            data, offsets = flatten_bytes(batch["text"])
            chunk_counts = count_chunks(np.diff(offsets))
            scores.append(
                network.probabilities(
                    extract_chunks(data, offsets, chunk_counts), chunk_counts
                )
            )
        return pa.array(np.concatenate(scores))

    return quality_score(text_or_empty())


def _fetch_examples(
    examples: DataFrame, row_ids: list[int], sizes: np.ndarray
) -> Iterator[Row]:
    """Stream each requested example's index in `row_ids` and its text bytes, in arbitrary order."""
    row_indices = pa.table({"row_id": row_ids, "place": np.arange(len(row_ids))})
    selected = examples.join(
        broadcast(examples.sparkSession.createDataFrame(row_indices)), "row_id"
    )
    texts = selected.select("place", col("text").cast("binary"))
    return texts.repartition(
        int(sizes.sum()) // FETCH_BYTES + 1, "place"
    ).toLocalIterator()
