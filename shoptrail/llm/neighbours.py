"""Approximate nearest neighbour search with a permutation index (Amato and Savino, 2008).

Each vector is represented by a ranked list of its nearest pivots. Nearby vectors rank the pivots
similarly, so the Spearman footrule between two lists is a proxy for their distance. Each pivot has
a posting list of the vectors that reference it. A search accumulates the footrule over the posting
lists of the query's pivots and reranks the best candidates by exact distance.

The index is partitioned by nearest pivot into shards of bounded size, and a query probes the shards
of its own nearest pivots. The number of probes and the rerank fraction are tuned against a
brute-force search.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    exists,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from shoptrail.llm.batches import to_binary_array, lengths_to_offsets, ranges
from shoptrail.llm.frames import Batches, map_batches, map_groups
from shoptrail.operators.ranking import top_k_per_group
from shoptrail.sources.scratch import materialize

# Number of vectors compared with all pivots in one batch.
VECTORS_PER_BATCH = 1024
# Minimum candidates reranked per requested neighbour in each probed shard, regardless of tuning.
MIN_CANDIDATES_PER_NEIGHBOUR = 4
# Pivot ids are stored as signed 16-bit integers.
MAX_PIVOTS = 2**15 - 1


@dataclass(frozen=True)
class Pivots:
    """Pivot vectors, the permutation prefix length, and the shard range of each pivot's cell."""

    vectors: np.ndarray
    prefix_length: int
    first_shards: np.ndarray | None = None
    shard_counts: np.ndarray | None = None

    def order_for(self, vectors: np.ndarray) -> np.ndarray:
        """Return all pivot ids for each vector, sorted from nearest to farthest."""
        relative_distances = (self.vectors**2).sum(
            axis=1
        ) - 2 * vectors @ self.vectors.T
        return np.argsort(relative_distances, axis=1, kind="stable").astype(np.int16)

    def prefixes(self, permutations: np.ndarray) -> pa.Array:
        """Return the first `prefix_length` pivots of each permutation as an Arrow list array."""
        offsets = np.arange(len(permutations) + 1, dtype=np.int32) * self.prefix_length
        return pa.ListArray.from_arrays(
            offsets, permutations[:, : self.prefix_length].ravel()
        )


@dataclass(frozen=True)
class PermutationIndex:
    """The pivots and a materialized table of `vec_id`, `vector`, `prefix` and `shard`."""

    pivots: Pivots
    entries: DataFrame


@dataclass(frozen=True)
class SearchParams:
    """The number of cells to probe (`probes`) and the fraction of each shard to rerank (`share`)."""

    probes: int
    share: float
    measured_recall: float | None = None


def build_index(
    embeddings: DataFrame,
    pivot_count: int = 512,
    prefix_length: int = 64,
    shard_rows: int = 16_384,
) -> PermutationIndex:
    """Build an index over `vec_id` and `embedding`, sampling `pivot_count` rows as pivots.

    Rows are skipped if the id is null, or if the vector is null, is all zeros, differs from the
    most common dimension, or has a null or non-finite component. Duplicate ids keep the
    lexicographically smallest vector. Other columns are ignored. Empty input gives an empty index.
    """
    if not 0 < pivot_count <= MAX_PIVOTS:
        raise ValueError(f"pivot_count must lie from 1 to {MAX_PIVOTS}")
    valid_vectors = _filter_valid_vectors(embeddings)
    length_counts = valid_vectors.groupBy(F.size("vector").alias("length")).count()
    dimension, _ = length_counts.orderBy(desc("count"), "length").first() or (0, 0)
    vectors = materialize(_deduplicate_by_id(valid_vectors, dimension), "vectors")

    sample = vectors.orderBy(xxhash64("vec_id")).limit(pivot_count).collect()
    sampled_vectors = np.reshape(
        [row.vector for row in sample], (len(sample), dimension)
    )
    pivot_vectors = np.unique(sampled_vectors, axis=0)
    pivots = Pivots(pivot_vectors, min(prefix_length, len(pivot_vectors)))

    def add_prefixes(batches: Batches) -> Batches:
        for batch in _slices(batches):
            permutations = pivots.order_for(_vectors(batch))
            yield batch.append_column("prefix", pivots.prefixes(permutations))

    entries = materialize(
        map_batches(vectors, add_prefixes, _schema_with_prefix(vectors)), "pivot_lists"
    )
    return _assign_shards(entries, pivots, shard_rows)


def tune_search_params(
    index: PermutationIndex,
    queries: DataFrame,
    k: int = 10,
    target_recall: float = 0.97,
    sample_size: int = 128,
) -> SearchParams:
    """Find the cheapest search parameters that reach `target_recall` on a sample of the queries.

    A single pass over the index compares `sample_size` queries with every vector and records the
    probe count and rerank fraction needed to retrieve each exact neighbour.
    """
    pivots = index.pivots
    sample = (
        _prepare_queries(index, queries)
        .orderBy(xxhash64("vec_id", lit(1)))
        .limit(sample_size)
    )
    query_table = sample.toArrow()
    if not query_table.num_rows:
        return SearchParams(1, 0.0)
    query_ids = query_table["vec_id"].to_numpy()
    vectors = _vectors(query_table)

    def compute_ground_truth(entries: pa.Table) -> pa.Table:
        shard = _Shard(_prune_duplicate_vectors(entries, k))
        results = []
        shard_offsets = entries["shard"][0].as_py() - pivots.first_shards
        cell_in_shard = (shard_offsets >= 0) & (shard_offsets < pivots.shard_counts)
        for query_id, vector, permutation in zip(
            query_ids, vectors, pivots.order_for(vectors)
        ):
            rows, columns = shard.rerank(query_id, vector, np.arange(shard.size), k)
            footrules = shard.footrules(permutation[: pivots.prefix_length])
            columns["share"] = (
                (footrules < footrules[rows, None]).sum(axis=1) + 1
            ) / shard.size
            columns["probes"] = np.full(
                len(rows), cell_in_shard[permutation].argmax() + 1
            )
            results.append(pa.record_batch(columns))
        return pa.Table.from_batches(results).combine_chunks()

    schema = "query_id long, vec_id long, score double, share double, probes long"
    ground_truth = _top_k_neighbours(
        map_groups(index.entries, "shard", compute_ground_truth, schema), k
    ).toArrow()
    if not ground_truth.num_rows:
        return SearchParams(1, 0.0)
    required_probes = ground_truth["probes"].to_numpy()
    probes = np.quantile(required_probes, (2 + target_recall) / 3, method="higher")
    fractions = np.sort(
        np.where(required_probes <= probes, ground_truth["share"].to_numpy(), np.inf)
    )
    fraction = fractions[math.ceil(target_recall * len(fractions)) - 1]
    return SearchParams(
        int(probes),
        float(min(fraction, 1)),
        float(np.mean(fractions <= min(fraction, 1))),
    )


def search_index(
    index: PermutationIndex,
    queries: DataFrame,
    params: SearchParams,
    k: int = 10,
    block_rows: int = 8192,
) -> DataFrame:
    """Find the approximate `k` nearest neighbours of each query.

    Returns `query_id`, `rank` (1-based), `vec_id` and `score`, the Euclidean distance in double
    precision. Ties are broken by the smaller id, and a query's own id is excluded. Queries are
    validated and deduplicated like the indexed rows; invalid queries return no results. Each task
    holds one shard and about `block_rows` queries.
    """
    pivots = index.pivots

    def route_to_shards(batches: Batches) -> Batches:
        for batch in _slices(batches, max(1, VECTORS_PER_BATCH // params.probes)):
            permutations = pivots.order_for(_vectors(batch))
            shards = [
                np.unique(
                    ranges(pivots.first_shards[cells], pivots.shard_counts[cells])
                )
                for cells in permutations[:, : params.probes]
            ]
            query_indices = np.repeat(np.arange(len(shards)), list(map(len, shards)))
            with_prefix = batch.append_column("prefix", pivots.prefixes(permutations))
            yield with_prefix.take(query_indices).append_column(
                "shard", pa.array(np.concatenate(shards))
            )

    def search_shard(entries: pa.Table, query_table: pa.Table) -> pa.Table:
        results = []
        if entries.num_rows and query_table.num_rows:
            shard = _Shard(_prune_duplicate_vectors(entries, k))
            num_candidates = max(
                math.ceil(params.share * shard.size), MIN_CANDIDATES_PER_NEIGHBOUR * k
            )
            cutoff_index = min(num_candidates, shard.size) - 1
            vectors = _vectors(query_table)
            prefixes = _to_matrix(query_table["prefix"])
            for query_id, vector, prefix in zip(
                query_table["vec_id"].to_numpy(), vectors, prefixes
            ):
                footrules = shard.footrules(prefix)
                candidates = np.flatnonzero(
                    footrules <= np.partition(footrules, cutoff_index)[cutoff_index]
                )
                results.append(
                    pa.record_batch(shard.rerank(query_id, vector, candidates, k)[1])
                )
        schema = pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        )
        return pa.Table.from_batches(results, schema).combine_chunks()

    valid_queries = _prepare_queries(index, queries)
    routed = map_batches(
        valid_queries,
        route_to_shards,
        f"{_schema_with_prefix(valid_queries)}, shard long",
    )
    shard_queries = materialize(routed, "shard_visits")
    block_counts = shard_queries.groupBy("shard").agg(
        ceil(count("*") / block_rows).alias("blocks")
    )
    block_counts = materialize(block_counts, "query_blocks")
    block_ids = explode(sequence(lit(0), col("blocks") - 1))
    entries = index.entries.join(block_counts, "shard").withColumn("block", block_ids)
    query_blocks = shard_queries.join(block_counts, "shard").withColumn(
        "block", pmod(xxhash64("vec_id"), "blocks")
    )
    neighbours = (
        entries.drop("blocks")
        .groupBy("shard", "block")
        .cogroup(query_blocks.drop("blocks").groupBy("shard", "block"))
        .applyInArrow(search_shard, "query_id long, vec_id long, score double")
    )
    return _top_k_neighbours(neighbours, k).select(
        "query_id", col("place").alias("rank"), "vec_id", "score"
    )


class _Shard:
    """The vectors of one shard and their inverted index."""

    def __init__(self, entries: pa.Table):
        self._ids = entries["vec_id"].to_numpy()
        self._vectors = _vectors(entries)
        prefixes = _to_matrix(entries["prefix"])
        self.size, self._length = prefixes.shape
        order = np.argsort(prefixes.ravel(), kind="stable")
        self._posted_pivots = prefixes.ravel()[order]
        self._posted_rows, self._posted_places = np.divmod(order, self._length)

    def footrules(self, prefix: np.ndarray) -> np.ndarray:
        """Return each vector's footrule distance to a query. Pivots not in a prefix rank last."""
        distances = np.full(self.size, self._length * (self._length + 1))
        posting_ranges = np.searchsorted(
            self._posted_pivots, np.column_stack([prefix, prefix + 1])
        )
        for rank, (start, end) in enumerate(posting_ranges):
            max_ranks = np.maximum(self._posted_places[start:end], rank)
            distances[self._posted_rows[start:end]] -= 2 * (self._length - max_ranks)
        return distances

    def rerank(
        self, query_id: int, vector: np.ndarray, rows: np.ndarray, k: int
    ) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Return the indices and result columns of the `k` nearest `rows` by exact distance."""
        rows = rows[self._ids[rows] != query_id]
        scores = np.sqrt(np.square(self._vectors[rows] - vector).sum(axis=1))
        top_k = np.lexsort((self._ids[rows], scores))[:k]
        return rows[top_k], {
            "query_id": np.full(len(top_k), query_id),
            "vec_id": self._ids[rows[top_k]],
            "score": scores[top_k],
        }


def _prune_duplicate_vectors(entries: pa.Table, k: int) -> pa.Table:
    """Drop duplicate vectors that cannot be among any query's `k` nearest neighbours.

    Ties are broken by the smaller id, so each distinct vector needs only its `k` smallest ids, plus
    one in case the query is among them. This bounds the search cost of heavily duplicated vectors.
    """
    vectors = _to_matrix(entries["vector"])
    vector_bytes = to_binary_array(
        vectors, np.arange(len(vectors) + 1) * vectors.shape[1]
    )
    codes = vector_bytes.dictionary_encode().indices.to_numpy()
    order = np.lexsort((entries["vec_id"].to_numpy(), codes))
    counts = np.bincount(codes)
    return entries.take(
        order[ranges(lengths_to_offsets(counts)[:-1], np.minimum(counts, k + 1))]
    )


def _filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Keep rows with a non-null id and a finite, non-zero vector.

    Single-precision vectors are not upcast until a task computes with them.
    """
    selected = embeddings.select(
        col("vec_id").cast("long"), col("embedding").alias("vector")
    )
    is_float32 = dict(selected.dtypes)["vector"] == "array<float>"
    rows = selected.withColumn(
        "vector", col("vector").cast("array<float>" if is_float32 else "array<double>")
    )
    # Spark sorts NaN above infinity, so this comparison also rejects NaN.
    is_finite = forall(
        "vector", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    return rows.filter(
        rows.vec_id.isNotNull() & is_finite & exists("vector", lambda x: x != 0)
    )


def _schema_with_prefix(vectors: DataFrame) -> str:
    return f"vec_id long, vector {dict(vectors.dtypes)['vector']}, prefix array<short>"


def _deduplicate_by_id(vectors: DataFrame, dimension: int) -> DataFrame:
    matching_vectors = vectors.filter(F.size("vector") == dimension)
    return matching_vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _prepare_queries(index: PermutationIndex, queries: DataFrame) -> DataFrame:
    return _deduplicate_by_id(
        _filter_valid_vectors(queries), index.pivots.vectors.shape[1]
    )


def _assign_shards(
    entries: DataFrame, pivots: Pivots, shard_rows: int
) -> PermutationIndex:
    """Partition the cells into evenly sized shards, merging small cells and splitting large ones."""
    cell = col("prefix")[0]
    sizes = np.zeros(len(pivots.vectors), np.int64)
    for pivot_id, size in entries.groupBy(cell).count().collect():
        sizes[pivot_id] = size
    starts = lengths_to_offsets(sizes)[:-1]
    total = max(int(sizes.sum()), 1)
    shard_size = math.ceil(total / math.ceil(total / shard_rows))
    first_shards = np.minimum(starts, total - 1) // shard_size
    shard_counts = np.maximum((starts + sizes - 1) // shard_size - first_shards + 1, 1)

    start, size = (lit(values).cast("array<long>")[cell] for values in (starts, sizes))
    shard = floor((start + pmod(xxhash64("vec_id"), size)) / shard_size)
    return PermutationIndex(
        Pivots(pivots.vectors, pivots.prefix_length, first_shards, shard_counts),
        entries.withColumn("shard", shard),
    )


def _top_k_neighbours(candidates: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(candidates, ["query_id"], [col("score"), col("vec_id")], k)


def _slices(batches: Batches, max_rows: int = VECTORS_PER_BATCH) -> Batches:
    for batch in batches:
        for start in range(0, batch.num_rows, max_rows):
            yield batch.slice(start, max_rows)


def _vectors(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return _to_matrix(rows["vector"]).astype(np.float64, copy=False)


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)
