"""Vectorized helpers for processing Arrow batches within a task."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Approximate number of text bytes processed at a time, to keep temporary arrays small.
MAX_BATCH_BYTES = 1 << 20
# Fixed per-row overhead, so that batches of empty texts are also bounded.
ROW_BYTES = 64


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def split_into_spans(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Split items into contiguous spans, each exceeding `target_size` by less than its last item."""
    if len(sizes):
        boundaries = (
            np.flatnonzero(np.diff(lengths_to_offsets(sizes)[:-1] // target_size)) + 1
        )
        yield from pairwise([0, *boundaries.tolist(), len(sizes)])


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = MAX_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about `target_bytes` of `text`."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy() + ROW_BYTES
        for start, end in split_into_spans(sizes, target_bytes):
            yield batch.slice(start, end - start)


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[list[int], Iterator[pa.RecordBatch]]]:
    """Group consecutive rows by non-null integer key columns, across batch boundaries.

    Yields each group's key values and a lazy iterator over its batch slices.
    """

    def iter_runs():
        for batch in batches:
            if batch.num_rows:
                key_values = np.column_stack([batch[key].to_numpy() for key in keys])
                boundaries = (
                    np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
                )
                for start, end in pairwise([0, *boundaries.tolist(), batch.num_rows]):
                    yield key_values[start].tolist(), batch.slice(start, end - start)

    for key_values, runs in groupby(iter_runs(), key=itemgetter(0)):
        yield key_values, map(itemgetter(1), runs)


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values in a sorted array."""
    return np.flatnonzero(
        np.concatenate(
            [[len(sorted_values) > 0], sorted_values[1:] != sorted_values[:-1]]
        )
    )


def find_sorted(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the `targets` found in a sorted array, and their indices in that array."""
    indices = np.searchsorted(sorted_values, targets)
    found = indices < len(sorted_values)
    found[found] = sorted_values[indices[found]] == targets[found]
    return found, indices[found]


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null string or binary values, and their offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split a numeric array into binary values at the given element offsets."""
    byte_offsets = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return each word's 64-bit hash and each text's word count."""
    texts = pc.ascii_trim_whitespace(texts)
    has_words = pc.binary_length(texts).to_numpy() > 0
    words = pc.ascii_split_whitespace(texts.filter(has_words))
    counts = np.zeros(len(texts), np.int64)
    counts[has_words] = pc.list_value_length(words).to_numpy()

    encoded = words.flatten().cast(pa.binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return hashes[encoded.indices.to_numpy()], counts
