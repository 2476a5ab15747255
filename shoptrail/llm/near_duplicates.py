"""Near-duplicate detection using Jaccard similarity over word shingles.

Exact duplicates are collapsed first. The distinct texts are indexed in a MinHash LSH forest, and
candidate pairs are verified with exact Jaccard similarity, one tile (pair of blocks) at a time. The
search starts at full depth and shortens the prefixes until the target recall is met at every
similarity, including the threshold itself. Whether a pair is found therefore does not depend on how
many more similar pairs the corpus contains.

Each tile emits link counts and a spanning forest rather than individual pairs. In a large group of
near-duplicates, each member is first compared with a single anchor. Jaccard distance is a metric,
so by the triangle inequality the members within half the maximum distance of the anchor form a
clique, and only the rest need tiled verification.
"""

import logging
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    floor,
    lit,
    make_valid_utf8,
    md5,
    monotonically_increasing_id,
    struct,
    unhex,
    xxhash64,
)

from shoptrail.graphs.components import find_connected_components
from shoptrail.llm.batches import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    split_batches,
    run_starts,
    iter_sorted_groups,
)
from shoptrail.llm.frames import (
    Batches,
    broadcast_if_small,
    doc_id,
    map_batches,
    text_or_empty,
)
from shoptrail.llm.lsh_forest import ForestConfig
from shoptrail.llm.shingles import (
    jaccard,
    jaccard_matrix,
    minhash_labels,
    shingle_hashes,
)
from shoptrail.operators.joins import join_lookup, with_group_totals
from shoptrail.sources.scratch import materialize

log = logging.getLogger(__name__)

LINKS = "text_id long, root long, links long, weakest double"


def cluster_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_size: int = 5,
    target_recall: float = 0.99999,
    forest: ForestConfig = ForestConfig(),
    count_links: bool = True,
) -> DataFrame:
    """Link rows with similarity of at least `threshold` and cluster them by connected component.

    Returns one row per input row with `doc_id`, `class_id` (the smallest id in the cluster),
    `n_links` (the number of other rows linked to it, including exact duplicates), `class_size`, the
    text's `digest`, and `is_first`, which flags the cluster's representative id and text. If
    `count_links` is false, `n_links` is omitted and texts linked to the same anchor do not need to
    be compared with each other.

    The full text is lower-cased and split on ASCII whitespace, without truncation. A text with
    fewer than `shingle_size` words forms a single shingle, and null, empty and blank texts are all
    linked. Repeated rows count as exact duplicates. Null ids sort last, so `class_id` is null only
    if every id in the cluster is null. Other columns are ignored. Empty input gives empty output.
    """
    if not (0 < threshold <= 1 and 0 < target_recall < 1):
        raise ValueError("threshold must lie in (0, 1] and target_recall in (0, 1)")
    keyed_docs = documents.select(
        doc_id(), _text_digest(), make_valid_utf8(text_or_empty()).alias("text")
    )
    signatures = map_batches(
        keyed_docs,
        partial(
            _compute_signatures,
            width=shingle_size,
            permutations=forest.trees * forest.depth,
        ),
        "doc_id long, digest binary, n_shingles long, signature binary",
    )
    rows = materialize(
        signatures.withColumn("text_id", monotonically_increasing_id()), "signatures"
    )
    texts = materialize(
        rows.groupBy("digest").agg(
            F.min("text_id").alias("text_id"),
            F.min("doc_id").alias("doc_id"),
            count("*").alias("copies"),
        ),
        "distinct_texts",
    )
    distinct_rows = rows.join(
        broadcast_if_small(texts.select("text_id")), "text_id", "semi"
    )
    min_depth = forest.depth_for(target_recall, [threshold])
    tries = forest.plant(
        distinct_rows.withColumn("salt", xxhash64("digest")), min_depth
    )
    candidates = _build_shingle_sets(
        keyed_docs, texts.join(tries, "text_id", "semi"), shingle_size
    )
    anchor_threshold = (1 + threshold) / 2 if count_links else threshold
    cliques = _find_cliques(
        candidates, forest.anchors(tries, min_depth), anchor_threshold
    )

    depth = forest.depth
    while True:
        links = _verify(forest.tiles(tries, depth, candidates, cliques), threshold)
        required_depth = forest.depth_for(
            target_recall, _collect_min_similarities(links, threshold)
        )
        log.info(
            "searched prefixes of %d labels; the target recall needs %d",
            depth,
            required_depth,
        )
        if required_depth >= depth:
            break
        depth = required_depth
    clusters = _assign_clusters(
        rows, texts, links.drop("weakest").unionByName(_clique_links(cliques))
    )
    return clusters if count_links else clusters.drop("n_links")


def deduplicate_by_cluster(documents: DataFrame, clusters: DataFrame) -> DataFrame:
    """Keep one row, with all its columns, per cluster from `cluster_near_duplicates`."""
    duplicate_keys = (
        clusters.filter(col("class_size") > 1).select(_row_key(), "is_first").distinct()
    )
    duplicate_keys = broadcast_if_small(materialize(duplicate_keys, "grouped_rows"))
    rows = documents.select(struct("*").alias("document"), doc_id(), _text_digest())
    rows = rows.select("document", _row_key())
    representatives = rows.join(
        duplicate_keys.filter("is_first"), "row_key", "semi"
    ).dropDuplicates(["row_key"])
    return (
        rows.join(duplicate_keys, "row_key", "anti")
        .unionByName(representatives)
        .select("document.*")
    )


def _text_digest() -> Column:
    return unhex(md5(text_or_empty())).alias("digest")


def _row_key() -> Column:
    id_string = coalesce(col("doc_id").cast("string"), lit(""))
    return concat("digest", id_string.cast("binary")).alias("row_key")


def _compute_signatures(batches: Batches, width: int, permutations: int) -> Batches:
    for batch in split_batches(batches):
        hashes, sizes = shingle_hashes(batch["text"], width)
        labels = minhash_labels(hashes, sizes, permutations)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "digest": batch["digest"],
                "n_shingles": sizes,
                "signature": to_binary_array(
                    labels, np.arange(len(sizes) + 1) * permutations
                ),
            }
        )


def _build_shingle_sets(
    keyed_docs: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    """Re-read the candidate texts and materialize their shingle sets.

    Shingle sets are too large to store for the whole corpus.
    """

    def compute_distinct_shingles(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            hashes, sizes = shingle_hashes(batch["text"], width)
            sorted_hashes = map(
                np.sort, np.split(hashes, lengths_to_offsets(sizes)[1:-1])
            )
            shingle_sets = pa.array(
                [values[run_starts(values)].tobytes() for values in sorted_hashes],
                pa.binary(),
            )
            yield batch.select(["text_id", "copies"]).append_column(
                "shingles", shingle_sets
            )

    keys = materialize(
        candidates.select(_row_key(), "text_id", "copies"), "candidate_texts"
    )
    matched = keyed_docs.select(_row_key(), "text").join(
        broadcast_if_small(keys), "row_key"
    )
    deduplicated = matched.select("text_id", "copies", "text").dropDuplicates(
        ["text_id"]
    )
    schema = "text_id long, copies long, shingles binary"
    return materialize(
        map_batches(deduplicated, compute_distinct_shingles, schema), "shingle_sets"
    )


def _find_cliques(
    candidates: DataFrame, anchors: DataFrame, anchor_threshold: float
) -> DataFrame:
    """Return the texts whose similarity to their anchor (`root`) exceeds `anchor_threshold`."""

    def filter_by_similarity(batches: Batches) -> Batches:
        for batch in batches:
            is_similar = [
                jaccard(
                    *(
                        np.frombuffer(shingles.as_buffer(), np.uint64)
                        for shingles in pair
                    )
                )
                > anchor_threshold
                for pair in zip(batch["shingles"], batch["centre"])
            ]
            yield batch.select(["text_id", "root", "copies"]).filter(
                pa.array(is_similar, pa.bool_())
            )

    anchors = materialize(anchors.withColumnRenamed("anchor", "root"), "anchors")
    anchor_shingles = candidates.selectExpr("text_id AS root", "shingles AS centre")
    anchor_shingles = anchor_shingles.join(anchors.select("root").distinct(), "root")
    pairs = join_lookup(candidates.join(anchors, "text_id"), anchor_shingles, ["root"])
    members = map_batches(
        pairs, filter_by_similarity, "text_id long, root long, copies long"
    )
    return materialize(members.repartition("text_id"), "cliques")


def _clique_links(cliques: DataFrame) -> DataFrame:
    with_totals = with_group_totals(cliques, ["root"], total="copies")
    return with_totals.selectExpr("text_id", "root", "total - copies AS links")


def _verify(tiles: DataFrame, threshold: float) -> DataFrame:
    def verify_tiles(batches: Batches) -> Batches:
        buffer = []
        for (low, high), tile_batches in iter_sorted_groups(batches, ["low", "high"]):
            buffer.append(
                _tile_links(pa.concat_batches(list(tile_batches)), low, high, threshold)
            )
            if len(buffer) == 256:
                yield pa.concat_batches(buffer)
                buffer = []
        if buffer:
            yield pa.concat_batches(buffer)

    sorted_tiles = tiles.repartition("low", "high").sortWithinPartitions("low", "high")
    return materialize(map_batches(sorted_tiles, verify_tiles, LINKS), "links")


def _tile_links(
    tile: pa.RecordBatch, low: int, high: int, threshold: float
) -> pa.RecordBatch:
    """Return each linked text's linked row count, minimum link similarity and component root."""
    ids, copies, blocks = (
        tile[name].to_numpy() for name in ("text_id", "copies", "block")
    )
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)
    data, offsets = flatten_bytes(tile["shingles"])
    similarity = jaccard_matrix(
        data.view(np.uint64), np.diff(offsets) // 8, left, right
    )
    if low == high:
        similarity = np.triu(similarity, 1)
    is_linked = similarity >= threshold

    link_counts = np.zeros(len(ids), np.int64)
    min_similarity = np.ones(len(ids))
    for axis, side, other_side in (
        (1, left, copies[right]),
        (0, right, copies[left, None]),
    ):
        link_counts[side] += (is_linked * other_side).sum(axis)
        min_similarity[side] = np.minimum(
            min_similarity[side], similarity.min(axis, where=is_linked, initial=1)
        )

    roots, previous_roots = ids.copy(), None
    while not np.array_equal(roots, previous_roots):
        previous_roots = roots.copy()
        for axis, side, other_side in ((1, left, right), (0, right, left[:, None])):
            neighbour_roots = np.broadcast_to(roots[other_side], is_linked.shape)
            roots[side] = np.minimum(
                roots[side], neighbour_roots.min(axis, where=is_linked, initial=2**62)
            )
    columns = {
        "text_id": ids,
        "root": roots,
        "links": link_counts,
        "weakest": min_similarity,
    }
    return pa.record_batch(
        {name: values[link_counts > 0] for name, values in columns.items()}
    )


def _collect_min_similarities(links: DataFrame, threshold: float) -> set[float]:
    """Return `threshold` and the minimum link similarities above it, floored to whole percents."""
    percents = links.select(floor(col("weakest") * 100)).distinct().collect()
    return {threshold} | {max(percent / 100, threshold) for (percent,) in percents}


def _assign_clusters(rows: DataFrame, texts: DataFrame, links: DataFrame) -> DataFrame:
    members = (
        texts.join(
            find_connected_components(links, "text_id", ["root"]), "text_id", "left"
        )
        .join(
            links.groupBy("text_id").agg(F.sum("links").alias("links")),
            "text_id",
            "left",
        )
        .select(
            coalesce("group_id", "text_id").alias("group_id"),
            struct(col("doc_id").isNull().alias("last"), "doc_id", "digest").alias(
                "own"
            ),
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
            "copies",
        )
    )
    members = materialize(members, "class_members")
    clusters = members.groupBy("group_id").agg(
        F.min("own").alias("first"), F.sum("copies").alias("class_size")
    )
    assignments = join_lookup(members, clusters, ["group_id"]).withColumn(
        "digest", col("own.digest")
    )
    representative = col("first")
    return (
        rows.select("doc_id", "digest")
        .join(assignments, "digest")
        .select(
            "doc_id",
            representative.doc_id.alias("class_id"),
            "n_links",
            "class_size",
            (
                col("doc_id").eqNullSafe(representative.doc_id)
                & (col("digest") == representative.digest)
            ).alias("is_first"),
            "digest",
        )
    )
