"""Hierarchical best-fit packing of tokenized documents into training sequences.

Segments are hash-partitioned into groups of bounded size, and each task packs its group using
best-fit decreasing. Nearly full bins are final. Underfull bins become items at the next level,
where they are merged with those of neighbouring groups and repacked, until one group remains.
"""

import math
from bisect import bisect_left, insort
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from shoptrail.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    split_batches,
    ranges,
)
from shoptrail.llm.frames import Batches, doc_id, map_batches, map_groups, text_or_empty
from shoptrail.llm.tokenization import encoder_for
from shoptrail.sources.scratch import materialize

SEGMENT_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
PLACEMENT_SCHEMA = "item long, bin long, offset long, next_group long, bin_length long"
ENCODE_BATCH_BYTES = 6 << 20


def tokenize_into_segments(
    documents: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 2
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split only documents that exceed `capacity`.

    Returns `doc_id`, `piece` (0-based segment index), `start`, `length` and `ids` (little-endian
    uint32). Texts are never truncated, and every segment after a document's first is full. A null
    or empty text yields only `end_id`. Rows with null or duplicate ids are processed independently.
    Other columns are ignored. Empty input gives empty output. Only the driver reads
    `tokenizer_file`.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    broadcast_definition = documents.sparkSession.sparkContext.broadcast(definition)
    tokenize = partial(
        _tokenize_and_split,
        definition=broadcast_definition,
        capacity=capacity,
        end_id=end_id,
    )
    return map_batches(
        documents.select(doc_id(), text_or_empty()), tokenize, SEGMENT_SCHEMA
    )


def pack_segments(
    segments: DataFrame,
    capacity: int = 1024,
    fill_threshold: float = 0.99,
    group_items: int = 200_000,
    fan_in: int = 16,
) -> DataFrame:
    """Assign each segment a `sequence_id` and an `offset` based on its `length`.

    Each sequence is filled contiguously from offset 0 and holds at most `capacity` tokens. A task
    packs about `group_items` lengths and never reads the other columns, which pass through
    unchanged; existing `sequence_id` and `offset` columns are replaced. Duplicate rows are placed
    separately, and segments of equal length are interchangeable. Empty input gives empty output.
    Raises `ValueError` if any length is null or outside the range 1 to `capacity`.
    """
    with_ids = segments.drop("sequence_id", "offset").select(
        monotonically_increasing_id().alias("item"), struct("*").alias("piece")
    )
    materialized = materialize(with_ids, "pieces")
    items = materialized.select(
        "item", col("piece.length").cast("long").alias("length")
    )
    total_count, valid_count = items.agg(
        count("*"), count_if(items.length.between(1, capacity))
    ).first()
    if valid_count < total_count:
        raise ValueError(
            f"{total_count - valid_count} pieces have no length from 1 to {capacity}"
        )

    num_groups = max(1, math.ceil(total_count / group_items))
    items = items.withColumn("group", pmod(xxhash64("item"), lit(num_groups)))
    pack = partial(
        _pack_group,
        capacity=capacity,
        full_length=fill_threshold * capacity,
        fan_in=fan_in,
        max_passed_on=max(1, group_items // fan_in),
    )
    levels = [materialize(map_groups(items, "group", pack, PLACEMENT_SCHEMA), "bins")]
    while num_groups > 1:
        num_groups = math.ceil(num_groups / fan_in)
        underfull = levels[-1].filter(col("next_group").isNotNull())
        items = underfull.selectExpr(
            "bin AS item", "bin_length AS length", "next_group AS group"
        )
        levels.append(
            materialize(map_groups(items, "group", pack, PLACEMENT_SCHEMA), "bins")
        )

    placements = levels.pop()
    while levels:
        placements = _compose_placements(levels.pop(), placements)
    return materialized.join(placements, "item").selectExpr(
        "piece.*", "bin AS sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed segments into rows of `sequence_id`, `ids`, `doc_ids` and `offsets`."""
    segments = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(segments)
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign each length, in order, to the fullest bin it fits in. Return bin ids and offsets."""
    bins_by_free_space: dict[int, list[int]] = {}
    free_sizes: list[int] = []
    bins, offsets, num_bins = [], [], 0
    for length in lengths.tolist():
        best_index = bisect_left(free_sizes, length)
        if best_index == len(free_sizes):
            bin_id, free_space = num_bins, capacity
            num_bins += 1
        else:
            free_space = free_sizes[best_index]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del bins_by_free_space[free_space], free_sizes[best_index]
        bins.append(bin_id)
        offsets.append(capacity - free_space)
        if remaining := free_space - length:
            if remaining not in bins_by_free_space:
                insort(free_sizes, remaining)
            bins_by_free_space.setdefault(remaining, []).append(bin_id)
    return np.array(bins, np.int64), np.array(offsets, np.int64)


def _tokenize_and_split(
    batches: Batches, definition: Broadcast, capacity: int, end_id: int
) -> Batches:
    for batch in split_batches(batches, ENCODE_BATCH_BYTES):
        ids, offsets = encoder_for(definition.value).encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        token_counts = np.diff(offsets) + 1
        segment_counts = (token_counts + capacity - 1) // capacity
        doc_indices = np.repeat(np.arange(len(token_counts)), segment_counts)
        segment_indices = ranges(np.zeros_like(segment_counts), segment_counts)
        ends = (
            token_counts[doc_indices]
            - (segment_counts[doc_indices] - 1 - segment_indices) * capacity
        )
        lengths = np.minimum(ends, capacity)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": segment_indices.astype(np.int32),
                "start": ends - lengths,
                "length": lengths,
                "ids": to_binary_array(ids, lengths_to_offsets(lengths)),
            }
        )


def _pack_group(
    items: pa.Table, capacity: int, full_length: float, fan_in: int, max_passed_on: int
) -> pa.Table:
    """Pack one group's items into bins.

    Each bin takes the id of its first item, whose row has `next_group` set if the bin is promoted
    to the next level. No two bins in a group fit together, so only the emptiest can benefit from a
    merge. Promoting at most `max_passed_on` of them keeps the next level's groups as small as this
    level's.
    """
    items = items.sort_by([("length", "descending"), ("item", "ascending")])
    ids = items["item"].to_numpy()
    lengths = items["length"].to_numpy()
    bins, offsets = best_fit(lengths, capacity)
    bin_lengths = np.bincount(bins, lengths).astype(np.int64)
    first_rows = np.flatnonzero(offsets == 0)

    emptiest_bins = np.argsort(bin_lengths, kind="stable")[:max_passed_on]
    not_promoted = np.ones(len(ids), bool)
    not_promoted[
        first_rows[emptiest_bins[bin_lengths[emptiest_bins] < full_length]]
    ] = False
    return pa.table(
        {
            "item": ids,
            "bin": ids[first_rows][bins],
            "offset": offsets,
            "next_group": pa.array(
                items["group"].to_numpy() // fan_in, mask=not_promoted
            ),
            "bin_length": bin_lengths[bins],
        }
    )


def _compose_placements(inner: DataFrame, outer: DataFrame) -> DataFrame:
    """Update the bin and offset of items whose bins were repacked at a higher level."""
    bin_mapping = outer.selectExpr("item AS bin", "bin AS outer_bin", "offset AS shift")
    return inner.join(bin_mapping, "bin", "left").select(
        "item",
        coalesce("outer_bin", "bin").alias("bin"),
        (col("offset") + coalesce("shift", lit(0))).alias("offset"),
    )
