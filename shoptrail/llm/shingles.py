"""Word shingles, their MinHash signatures and their exact overlaps, for the texts of one task."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shoptrail.llm.batches import (
    lengths_to_offsets,
    ranges,
    split_into_spans,
    hash_words,
)

LABEL_DTYPE = np.dtype("<u2")
# So many shingles are permuted at once, which keeps them in the processor's cache.
SHINGLES_PER_BATCH = 1 << 16
# So many shared shingles are the columns of one matrix product.
COLUMNS_PER_BATCH = 2048

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every `width` lower-cased words in a row, and how many each text has.

    A text with fewer words, or none, has one shingle of them all.
    """
    words, counts = hash_words(pc.utf8_lower(texts))
    offsets = lengths_to_offsets(np.maximum(counts, width))
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[ranges(offsets[:-1], counts)] = words

    hashes = np.ones(offsets[-1], np.uint64)
    for place in range(width):
        hashes = (hashes + padded[place : place + len(hashes)]) * _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    sizes = np.diff(offsets) - width + 1
    return hashes[ranges(offsets[:-1], sizes)], sizes


def minhash_labels(
    hashes: np.ndarray, sizes: np.ndarray, permutations: int
) -> np.ndarray:
    """For each text and permutation, 16 bits of the text's least shingle."""
    multipliers = (
        np.random.default_rng(0).integers(2**32, size=permutations, dtype=np.uint32) | 1
    )
    values = hashes.astype(np.uint32) | 1
    offsets = lengths_to_offsets(sizes)
    least = np.empty((permutations, len(sizes)), np.uint32)
    for first, end in split_into_spans(sizes, SHINGLES_PER_BATCH):
        some = values[offsets[first] : offsets[end]]
        starts = offsets[first:end] - offsets[first]
        for row, multiplier in zip(least, multipliers):
            np.minimum.reduceat(some * multiplier, starts, out=row[first:end])
    return (least.T >> 1).astype(LABEL_DTYPE, order="C")


def jaccard(one: np.ndarray, other: np.ndarray) -> float:
    """The exact similarity of two sets of shingles."""
    shared = len(np.intersect1d(one, other, assume_unique=True))
    return shared / (len(one) + len(other) - shared)


def jaccard_matrix(
    shingles: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """The exact similarity of each `left` set with each `right` one, among consecutive sets.

    Only shingles found in two sets can add to an overlap. Those become the columns of a 0/1
    matrix, whose product counts all overlaps at once.
    """
    order = np.argsort(shingles)
    repeats = shingles[order[1:]] == shingles[order[:-1]]
    follows = np.append(False, repeats)
    precedes = np.append(repeats, False)
    owners = np.repeat(np.arange(len(sizes)), sizes)[order[follows | precedes]]
    columns = np.cumsum(~follows[follows | precedes]) - 1

    overlaps = np.zeros((len(left), len(right)))
    for first in range(0, columns.max(initial=-1) + 1, COLUMNS_PER_BATCH):
        start, end = np.searchsorted(columns, [first, first + COLUMNS_PER_BATCH])
        holds = np.zeros((len(sizes), columns[end - 1] - first + 1), np.float32)
        holds[owners[start:end], columns[start:end] - first] = 1
        overlaps += holds[left] @ holds[right].T
    return overlaps / (sizes[left, None] + sizes[right] - overlaps)
