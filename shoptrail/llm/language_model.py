"""Score texts with a byte-level context-tree weighting model and a unigram baseline.

Both models see a text as its ASCII-lowercased words followed by an end-of-text marker. Both are
built from counts over all training texts, stored under 64-bit keys: a byte n-gram is its own key,
and a word is keyed by a negative hash. The counts grow with the corpus, so they are partitioned
into *shards*, each holding complete subtrees of the context tree. Only the fixed-size top levels
of the tree (`crown`) are collected to the driver.

For scoring, texts are packed into bounded-size *chunks*, identified by the `slab` column. A chunk
sends each shard one lookup request with deduplicated keys, so frequent words cause no more shuffle
traffic per chunk than rare ones.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from shoptrail.llm.batches import (
    find_sorted,
    flatten_bytes,
    lengths_to_offsets,
    split_batches,
    run_starts,
    iter_sorted_groups,
    hash_words,
)
from shoptrail.llm.context_tree import (
    SUBTREE_DEPTH,
    Level,
    Subtrees,
    build_top_levels,
    get_subtree_keys,
)
from shoptrail.llm.frames import Batches, doc_id, map_batches, text_or_empty
from shoptrail.sources.scratch import materialize

CHUNK_BYTES = 16 << 20
MAX_DEPTH = 6
END_KEY = -1
# Code lengths are integer multiples of this many bits, so their sums are exact in any order.
BIT_UNIT = 2.0**-28

COUNTS_SCHEMA = "shard int, keys array<long>, counts array<long>"
TOP_LEVEL_SUM_COLUMNS = ("zeros", "ones", "log_children")
TOTALS_SCHEMA = "doc_id long, n_tokens long, n_known long, log_counts double, n_bytes long, bits double"

Chunk = list[pa.RecordBatch]


@dataclass(frozen=True)
class KeySpace:
    """Maps texts to keys and keys to shards."""

    depth: int
    shards: int

    def tokens(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys of all words and end markers, and the token count per text."""
        hashes, counts = hash_words(texts)
        keys = (hashes | np.uint64(1 << 63)).view(np.int64)
        return np.insert(keys, np.cumsum(counts), END_KEY), counts + 1

    def grams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram ending at each byte or end marker, and the n-gram count per text."""
        data, offsets = flatten_bytes(
            pc.binary_join_element_wise("\n" * self.depth, texts, "\n", "")
        )
        windows = np.ndarray(
            len(data), "<i8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
        )
        in_bounds = np.ones(len(data), bool)
        in_bounds[offsets[1:, None] - np.arange(1, self.depth + 1)] = False
        return (
            windows[in_bounds] & (256 ** (self.depth + 1) - 1),
            np.diff(offsets) - self.depth,
        )

    def shard_of(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's shard, partitioning words by hash and n-grams by subtree hash."""
        hashes = np.where(
            keys < 0, keys, (get_subtree_keys(keys, self.depth) * 0x9E3779B1) >> 12
        )
        return (hashes % self.shards).astype(np.int32)

    def deal(self, **columns: np.ndarray) -> pa.RecordBatch:
        """Partition `keys` and any parallel arrays by shard, returning one row per shard."""
        shards = self.shard_of(columns["keys"])
        order = np.argsort(shards, kind="stable")
        starts = run_starts(shards[order])
        offsets = np.append(starts, len(order)).astype(np.int32)
        lists = {
            name: pa.ListArray.from_arrays(offsets, values[order])
            for name, values in columns.items()
        }
        return pa.record_batch({"shard": shards[order[starts]], **lists})


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. `counts` is a materialized table with one row per shard."""

    space: KeySpace
    counts: DataFrame
    crown: list[Level]
    train_tokens: int
    vocabulary: int


def fit_language_model(
    documents: DataFrame, depth: int = 4, shards: int | None = None
) -> LanguageModel:
    """Fit both models on `text` by counting words, and bytes in contexts of up to `depth` bytes.

    Null texts are treated as empty, and rows are not deduplicated. A model fitted on empty input
    assigns eight bits to every byte. `shards` defaults to one per four input partitions, with a
    minimum of 64.
    """
    if not SUBTREE_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must lie from {SUBTREE_DEPTH} to {MAX_DEPTH}")
    texts = documents.select(text_or_empty())
    space = KeySpace(depth, shards or max(64, texts.rdd.getNumPartitions() // 4))
    chunk_counts = map_batches(
        texts, partial(_count_chunk_keys, space=space), COUNTS_SCHEMA
    )
    by_shard = chunk_counts.repartition("shard").sortWithinPartitions("shard")
    counts = materialize(
        map_batches(by_shard, _merge_counts, COUNTS_SCHEMA), "model_counts"
    )

    summaries = map_batches(
        counts,
        partial(_summarise_shards, depth=depth),
        "node long, zeros long, ones long, log_children double",
    )
    sums = (
        summaries.groupBy("node").sum(*TOP_LEVEL_SUM_COLUMNS).toArrow().sort_by("node")
    )
    columns = [column.to_numpy() for column in sums.columns]
    # The first row, if present, is a sentinel holding the token count and vocabulary size.
    _, train_tokens, vocab_size, _ = (int(column[:1].sum()) for column in columns)
    crown = build_top_levels([column[1:] for column in columns])
    return LanguageModel(space, counts, crown, train_tokens, vocab_size)


def score_texts(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute the log10 probability of each row's text under both models.

    Returns one row per input row with `doc_id`, `n_tokens`, `n_known` (tokens seen in training),
    `train_tokens`, `base_score` (unigram model with add-one smoothing), `score` (byte-level context
    tree) and `bits_per_byte`.

    Texts are never truncated, and identical texts get identical scores. A null or blank text is
    scored as just the end marker. Null and duplicate ids pass through, other columns are ignored,
    and empty input produces empty output.
    """
    space = model.space
    serialized = map_batches(
        documents.select(doc_id(), text_or_empty()), _serialize_chunks, "content binary"
    )
    chunks = materialize(
        serialized.withColumn("slab", monotonically_increasing_id()), "slabs"
    )
    requests = map_batches(
        chunks,
        partial(_build_lookup_requests, space=space),
        "shard int, keys array<long>, slab long",
    )
    counts_and_requests = (
        model.counts.unionByName(requests, allowMissingColumns=True)
        .withColumn("is_request", col("slab").isNotNull().cast("int"))
        .repartition("shard")
        .sortWithinPartitions("shard", "is_request")
    )
    responses = map_batches(
        counts_and_requests,
        partial(_serve_lookups, depth=space.depth, crown=model.crown),
        "shard int, slab long, answers array<long>",
    )
    totals = (
        chunks.groupBy("slab")
        .cogroup(responses.groupBy("slab"))
        .applyInArrow(lambda left, right: _total(left, right, space), TOTALS_SCHEMA)
    )
    log_normalizer = math.log10(model.train_tokens + model.vocabulary + 1)
    return totals.select(
        "doc_id",
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        (col("log_counts") - col("n_tokens") * log_normalizer).alias("base_score"),
        (col("bits") * -math.log10(2)).alias("score"),
        (col("bits") / col("n_bytes")).alias("bits_per_byte"),
    )


def _iter_normalized_chunks(batches: Batches) -> Iterator[Chunk]:
    """Group rows into chunks, lowercasing each text and normalizing its whitespace."""
    chunk, size_bytes = [], 0
    for batch in split_batches(batches):
        words = pc.ascii_split_whitespace(
            pc.ascii_trim_whitespace(pc.ascii_lower(batch["text"]))
        )
        passthrough = batch.drop_columns("text").take(np.arange(batch.num_rows))
        columns = dict(
            zip(passthrough.column_names, passthrough.columns),
            text=pc.binary_join(words, " "),
        )
        chunk.append(pa.record_batch(columns))
        size_bytes += chunk[-1].nbytes
        if size_bytes >= CHUNK_BYTES:
            yield chunk
            chunk, size_bytes = [], 0
    if chunk:
        yield chunk


def _serialize_chunks(batches: Batches) -> Batches:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for chunk in _iter_normalized_chunks(batches):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, chunk[0].schema, options=options) as writer:
            for batch in chunk:
                writer.write_batch(batch)
        yield pa.record_batch(
            {"content": pa.array([sink.getvalue().to_pybytes()], pa.binary())}
        )


def _deserialize_chunk(content: pa.BinaryScalar) -> Chunk:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return list(pa.ipc.open_stream(content.as_buffer(), options=options))


def _sum_counts_by_key(
    parts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge (keys, counts) pairs into sorted distinct keys and their total counts."""
    keys, counts = map(np.concatenate, zip(*parts))
    order = np.argsort(keys)
    starts = run_starts(keys[order])
    return keys[order[starts]], np.add.reduceat(counts[order], starts)


def _count_chunk_keys(batches: Batches, space: KeySpace) -> Batches:
    for chunk in _iter_normalized_chunks(batches):
        batch_counts = [
            pc.value_counts(extract_keys(batch["text"])[0])
            for batch in chunk
            for extract_keys in (space.tokens, space.grams)
        ]
        keys, counts = pa.concat_arrays(batch_counts).flatten()
        encoded = keys.dictionary_encode()
        totals = np.bincount(encoded.indices.to_numpy(), counts.to_numpy()).astype(
            np.int64
        )
        yield space.deal(keys=encoded.dictionary.to_numpy(), counts=totals)


def _flatten_column(batch: pa.RecordBatch, column: str) -> np.ndarray:
    return batch[column].flatten().to_numpy()


def _merge_counts(batches: Batches) -> Batches:
    for (shard,), parts in iter_sorted_groups(batches, ["shard"]):
        keys = counts = np.empty(0, np.int64)
        for part in parts:
            keys, counts = _sum_counts_by_key(
                [
                    (keys, counts),
                    (_flatten_column(part, "keys"), _flatten_column(part, "counts")),
                ]
            )
        yield pa.record_batch(
            {"shard": np.int32([shard]), "keys": [keys], "counts": [counts]}
        )


def _summarise_shards(batches: Batches, depth: int) -> Batches:
    """Yield each shard's top-level sums, with its token count and vocabulary size as node 0."""
    for _, (shard,) in iter_sorted_groups(batches, ["shard"]):
        keys = _flatten_column(shard, "keys")
        counts = _flatten_column(shard, "counts")
        word_totals = (0, counts[keys < 0].sum(), (keys < 0).sum(), 0.0)
        sums = Subtrees(keys[keys >= 0], counts[keys >= 0], depth).crown_sums()
        yield pa.record_batch(
            list(map(np.append, sums, word_totals)), ["node", *TOP_LEVEL_SUM_COLUMNS]
        )


class _Shard:
    """Lookup table mapping word keys to counts and n-grams to code lengths in `BIT_UNIT`."""

    def __init__(
        self, keys: np.ndarray, counts: np.ndarray, depth: int, crown: list[Level]
    ):
        self._keys = keys
        self._answers = counts.copy()
        self._crown = crown
        self._subtrees = Subtrees(keys[keys >= 0], counts[keys >= 0], depth)
        self._answers[keys >= 0] = self._code_lengths(keys[keys >= 0])

    def answer(self, keys: np.ndarray) -> np.ndarray:
        values = np.zeros(len(keys), np.int64)
        found, indices = find_sorted(self._keys, keys)
        values[found] = self._answers[indices]
        is_unseen_ngram = ~found & (keys >= 0)
        values[is_unseen_ngram] = self._code_lengths(keys[is_unseen_ngram])
        return values

    def _code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        return np.rint(self._subtrees.code_lengths(ngrams, self._crown) / BIT_UNIT)


def _serve_lookups(batches: Batches, depth: int, crown: list[Level]) -> Batches:
    for _, shard_batches in iter_sorted_groups(batches, ["shard"]):
        shard = _Shard(np.empty(0, np.int64), np.empty(0, np.int64), depth, crown)
        for (is_request,), parts in iter_sorted_groups(shard_batches, ["is_request"]):
            for part in parts:
                if is_request:
                    offsets = lengths_to_offsets(
                        part["keys"].value_lengths().to_numpy()
                    ).astype(np.int32)
                    responses = pa.ListArray.from_arrays(
                        offsets, shard.answer(_flatten_column(part, "keys"))
                    )
                    yield part.select(["shard", "slab"]).append_column(
                        "answers", responses
                    )
                else:
                    shard = _Shard(
                        _flatten_column(part, "keys"),
                        _flatten_column(part, "counts"),
                        depth,
                        crown,
                    )


def _sorted_distinct(parts: list[pa.Array]) -> np.ndarray:
    return np.sort(pa.concat_arrays(parts).unique().to_numpy())


def _build_lookup_requests(batches: Batches, space: KeySpace) -> Batches:
    for chunks in batches:
        for content, chunk_id in zip(chunks["content"], chunks["slab"]):
            batch_keys = [
                pc.unique(extract_keys(batch["text"])[0])
                for batch in _deserialize_chunk(content)
                for extract_keys in (space.tokens, space.grams)
            ]
            requests = space.deal(keys=_sorted_distinct(batch_keys))
            yield requests.append_column("slab", pa.repeat(chunk_id, requests.num_rows))


def _total(chunk_table: pa.Table, responses: pa.Table, space: KeySpace) -> pa.Table:
    """Sum a chunk's lookup results per text. Responses omit keys and follow request order."""
    chunk = _deserialize_chunk(chunk_table["content"][0])
    tokens, ngrams = (
        [
            (pc.dictionary_encode(keys), sizes)
            for keys, sizes in (extract_keys(batch["text"]) for batch in chunk)
        ]
        for extract_keys in (space.tokens, space.grams)
    )
    requested_keys = _sorted_distinct([keys.dictionary for keys, _ in tokens + ngrams])
    results = np.empty(len(requested_keys), np.int64)
    results_by_shard = pc.list_flatten(responses.sort_by("shard")["answers"]).to_numpy()
    results[np.argsort(space.shard_of(requested_keys), kind="stable")] = (
        results_by_shard
    )

    def look_up(keys: pa.DictionaryArray) -> np.ndarray:
        return results[np.searchsorted(requested_keys, keys.dictionary.to_numpy())][
            keys.indices.to_numpy()
        ]

    def sum_per_text(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, lengths_to_offsets(sizes)[:-1])

    totals = []
    for batch, (token_keys, n_tokens), (ngram_keys, n_bytes) in zip(
        chunk, tokens, ngrams
    ):
        counts = look_up(token_keys)
        columns = {
            "doc_id": batch["doc_id"],
            "n_tokens": n_tokens,
            "n_known": sum_per_text(np.sign(counts), n_tokens),
            "log_counts": sum_per_text(np.log10(counts + 1.0), n_tokens),
            "n_bytes": n_bytes,
            "bits": sum_per_text(look_up(ngram_keys), n_bytes) * BIT_UNIT,
        }
        totals.append(pa.record_batch(columns))
    return pa.Table.from_batches(totals)
