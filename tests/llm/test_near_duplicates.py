"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import logging
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from shoptrail.llm import frames, near_duplicates, queries
from shoptrail.llm.lsh_forest import ForestConfig
from shoptrail.llm.near_duplicates import (
    cluster_near_duplicates,
    deduplicate_by_cluster,
)
from shoptrail.llm.shingles import minhash_labels, shingle_hashes
from shoptrail.session import overridden
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    read_sample_rows,
    add_conflicting_columns,
)
from tests.support import assert_rows, to_multiset, plan_of


def get_shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def cluster_by_brute_force(rows, threshold=0.8):
    """Return `(doc_id, class_id, n_links)` for each row, and each cluster's representative ID."""
    sets = [get_shingles(row[1]) for row in rows]
    postings = defaultdict(list)
    for i, shingles in enumerate(sets):
        for shingle in shingles:
            postings[shingle].append(i)
    clusters = [{i} for i in range(len(rows))]
    link_counts = Counter()
    for i, shingles in enumerate(sets):
        for j, overlap in Counter(
            n for shingle in shingles for n in postings[shingle]
        ).items():
            if (
                j != i
                and overlap / (len(shingles) + len(sets[j]) - overlap) >= threshold
            ):
                link_counts[i] += 1
                if clusters[i] is not clusters[j]:
                    clusters[i] |= clusters[j]
                    for member in clusters[j]:
                        clusters[member] = clusters[i]
    min_ids = {
        id(cluster): min({rows[member][0] for member in cluster} - {None}, default=None)
        for cluster in clusters
    }
    return [
        (row[0], min_ids[id(clusters[n])], link_counts[n]) for n, row in enumerate(rows)
    ], min_ids.values()


def apply_random_edits(text, seed, edits):
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def test_minhash_agreement_approximates_jaccard_similarity():
    texts = [
        apply_random_edits(generate_text(0, 400), edits, edits)
        for edits in (0, 4, 10, 40)
    ]
    signatures = minhash_labels(*shingle_hashes(pa.array(texts), 5), 2048)
    for text, signature in zip(texts, signatures):
        base_shingles = get_shingles(texts[0])
        edited_shingles = get_shingles(text)
        similarity = len(base_shingles & edited_shingles) / len(
            base_shingles | edited_shingles
        )
        assert np.mean(signature == signatures[0]) == pytest.approx(
            similarity, abs=0.04
        )


def test_handles_edge_cases_transitive_matches_and_threshold_boundary(spark):
    words = [f"w{i}" for i in range(400)]
    rows = EDGE_CASE_DOCUMENTS + [
        (20 - n, " ".join(words[9 * n : 9 * n + 100])) for n in range(15)
    ]
    # Documents 31 and 32 share 40 and 39 of document 30's 50 shingles: exactly 0.8 and just below.
    rows += [(30, " ".join(words[300:354])), (31, " ".join(words[300:344]).upper())]
    rows += [
        (32, "\n".join(words[311:354])),
        (33, apply_random_edits(generate_text("long", 40_000), 1, 300)),
    ]
    rows += [
        (34, generate_text("long", 20_000) + " " + generate_text("other end", 20_000)),
        (35, generate_text("no id")),
    ]
    input_df = add_conflicting_columns(
        documents(spark, rows), "digest", "text_id", "row_key", "class_id"
    )
    clusters_df = cluster_near_duplicates(input_df)
    expected, representative_ids = cluster_by_brute_force(rows)
    assert {(30, 30, 1), (32, 32, 0), (20, 6, 1), (9006, 33, 1), (34, 34, 0)} <= set(
        expected
    )
    assert_rows(clusters_df.select("doc_id", "class_id", "n_links"), expected)

    deduped_df = deduplicate_by_cluster(input_df, clusters_df)
    assert deduped_df.columns == input_df.columns
    assert to_multiset(deduped_df.select("doc_id")) == Counter(
        (doc_id,) for doc_id in representative_ids
    )


def test_oversized_nodes_are_split_into_blocks_without_losing_links(spark, caplog):
    rows = [
        (n, apply_random_edits(generate_text("base", 200), n, n % 5))
        for n in range(150)
    ]
    rows += [
        (200 + n, f"{generate_text('passage', 90)} {generate_text(n, 8 + n % 30)}")
        for n in range(150)
    ]
    with caplog.at_level(logging.INFO, "shoptrail.llm.near_duplicates"):
        config = ForestConfig(depth=16, block_texts=16, crowd=16)
        clusters_df = cluster_near_duplicates(
            documents(spark, rows), target_recall=0.999999, forest=config
        )
    assert_rows(
        clusters_df.select("doc_id", "class_id", "n_links"),
        cluster_by_brute_force(rows)[0],
    )
    prefix_lengths = [
        record.args[0] for record in caplog.records if "prefixes" in record.msg
    ]
    assert prefix_lengths[0] == 16 > prefix_lengths[-1]


@pytest.mark.parametrize(("edits", "count_links"), [(1, True), (3, False)])
def test_large_cluster_avoids_pairwise_comparison(
    spark, monkeypatch, edits, count_links
):
    def verify_spy(tiles, threshold):
        tile_counts.append(tiles.count())
        return original_verify(tiles, threshold)

    tile_counts = []
    original_verify = near_duplicates._verify
    monkeypatch.setattr(near_duplicates, "_verify", verify_spy)
    rows = [
        (n, apply_random_edits(generate_text("base", 150), n, edits if n else 0))
        for n in range(4000)
    ]
    config = ForestConfig(block_texts=100)
    clusters_df = cluster_near_duplicates(
        documents(spark, rows), forest=config, count_links=count_links
    )
    expected_row = (0, 3999, 4000) if count_links else (0, 4000)
    assert to_multiset(clusters_df.drop("doc_id", "is_first", "digest")) == {
        expected_row: 4000
    }
    assert max(tile_counts) < len(rows)


def test_lower_threshold_matches_brute_force(spark):
    rows = [
        (n, apply_random_edits(generate_text(n // 3, 120), n, 2 + n % 7))
        for n in range(90)
    ]
    clusters_df = cluster_near_duplicates(documents(spark, rows), threshold=0.5)
    assert_rows(
        clusters_df.select("doc_id", "class_id", "n_links"),
        cluster_by_brute_force(rows, 0.5)[0],
    )


def test_many_close_duplicates_do_not_stop_search_for_borderline_pairs(spark, caplog):
    rows = [(n, generate_text(n // 2, 150) + " end" * (n % 2)) for n in range(600)]
    with caplog.at_level(logging.INFO, "shoptrail.llm.near_duplicates"):
        clusters_df = cluster_near_duplicates(documents(spark, rows))
    assert_rows(
        clusters_df.select("doc_id", "class_id", "n_links"),
        cluster_by_brute_force(rows)[0],
    )
    prefix_lengths = [
        record.args[0] for record in caplog.records if "prefixes" in record.msg
    ]
    assert ForestConfig().chance(0.8, prefix_lengths[-1]) >= 0.99999


def test_empty_input_returns_no_clusters(spark):
    empty_df = documents(spark, [])
    clusters_df = cluster_near_duplicates(empty_df)
    assert (
        clusters_df.collect()
        == deduplicate_by_cluster(empty_df, clusters_df).collect()
        == []
    )


def test_job_finds_all_links_in_sample_data(spark, sample_shop):
    expected, _ = cluster_by_brute_force(
        read_sample_rows(sample_shop, "documents", "doc_id", "text")
    )
    assert_rows(queries.duplicate_classes(spark, sample_shop), expected)


def test_deduplicates_without_broadcast_joins(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", -1)
    rows = [
        (n, apply_random_edits(generate_text(n % 20, 150), n, n % 2)) for n in range(50)
    ]
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduped_df = deduplicate_by_cluster(
            documents(spark, rows), cluster_near_duplicates(documents(spark, rows))
        )
        assert "Broadcast" not in plan_of(deduped_df)
        assert_rows(deduped_df.select("doc_id", "text"), rows[:20])
