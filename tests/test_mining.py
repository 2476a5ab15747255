"""Test pattern mining and the similarity join against brute-force implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, product

import pytest
from pyspark.sql.functions import col

from shoptrail.mining import patterns, similarity
from shoptrail.mining.baskets import find_product_pairs
from shoptrail.mining.similarity import find_similar_sets
from shoptrail.plans import discovery
from shoptrail.plans.inputs_sql import WITH_ACTIONS
from tests.support import (
    make_action,
    assert_rows,
    make_conformed_df,
    run_sql,
    to_tuples,
)


def contains_subsequence(sequence, pattern):
    remaining = iter(sequence)
    return all(item in remaining for item in pattern)


def frequent_subsequences(sequences, min_count, max_length, prefix=()):
    """Yield each frequent subsequence with the number of sequences that contain it."""
    if len(prefix) == max_length:
        return
    for item, count in Counter(item for seq in sequences for item in set(seq)).items():
        if count >= min_count:
            yield (*prefix, item), count
            suffixes = [seq[seq.index(item) + 1 :] for seq in sequences if item in seq]
            yield from frequent_subsequences(
                suffixes, min_count, max_length, (*prefix, item)
            )


@pytest.mark.parametrize("shop", ["hostile_shop", "sample_shop"])
def test_frequent_category_sets_match_brute_force(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    query = (
        f"{WITH_ACTIONS} SELECT order_category_ids FROM actions WHERE kind = 'order'"
    )
    baskets = [
        sorted(set(ids) - {""}) for (ids,) in to_tuples(run_sql(data_dir, query))
    ]
    num_baskets = sum(map(bool, baskets))
    expected = frequent_subsequences(baskets, max(5, num_baskets / 200), 5)
    assert_rows(
        discovery.frequent_category_sets(spark, data_dir),
        [(items, count, count / num_baskets) for items, count in expected],
    )


@pytest.mark.parametrize("shop", ["hostile_shop", "sample_shop"])
def test_frequent_page_sequences_match_brute_force(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    query = f"{WITH_ACTIONS} SELECT list(page_id ORDER BY step) FROM trails GROUP BY session_id"
    sequences = [seq for (seq,) in to_tuples(run_sql(data_dir, query))]
    expected = frequent_subsequences(sequences, max(10, len(sequences) / 20), 7)
    assert_rows(
        discovery.frequent_page_sequences(spark, data_dir),
        [
            (items, count, count / len(sequences))
            for items, count in expected
            if len(items) > 1
        ],
    )


def test_min_support_is_inclusive(spark):
    baskets = ["a"] * 7 + ["b"] * 6 + [f"single {i}" for i in range(87)]
    actions_df = make_conformed_df(
        spark, [make_action(order_category_ids=basket) for basket in baskets]
    )
    assert_rows(
        patterns.find_frequent_category_sets(actions_df, min_support=0.07),
        [(("a",), 7, 0.07)],
    )


def test_pruning_preserves_subsequences_up_to_max_length(spark):
    rng = random.Random(0)
    sequences = [rng.choices([1, 2, 3, 4], [60, 30, 3, 1], k=150) for _ in range(30)]
    sequences.append([1, 2] * 5_000 + [3] + [2, 1] * 5_000)
    df = spark.createDataFrame([(seq,) for seq in sequences], "pages array<bigint>")
    pruned_col = patterns.prune_redundant_pages(col("pages"), max_length=4, block=32)
    for original, pruned in df.select("pages", pruned_col).collect():
        assert len(pruned) < 70
        assert contains_subsequence(original, pruned)
        for pattern in product([1, 2, 3, 4], repeat=4):
            assert contains_subsequence(pruned, pattern) == contains_subsequence(
                original, pattern
            )


def order(products):
    return make_action(
        order_category_ids="1", order_product_ids=",".join(map(str, products))
    )


@pytest.mark.parametrize("min_baskets", [1, 2, 3])
def test_product_pairs_from_basket_overlaps_match_brute_force(spark, min_baskets):
    rng = random.Random(2)
    baskets = [
        rng.sample(range(90), size) for size in [2, 3, 4] * 20 + [40, 50, 60, 70]
    ]
    baskets += [baskets[0], baskets[-1]]
    support = Counter(item for basket in baskets for item in basket)
    pair_support = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    assert_rows(
        find_product_pairs(
            make_conformed_df(spark, map(order, baskets)), min_baskets, bulk_size=10
        ),
        [
            (
                a,
                b,
                count,
                support[a],
                support[b],
                count * len(baskets) / support[a] / support[b],
            )
            for (a, b), count in pair_support.items()
            if count >= min_baskets
        ],
    )


def test_full_catalogue_order_avoids_quadratic_pair_explosion(spark):
    pairs = [(item, item + 1) for item in range(0, 64_000, 2)]
    result_df = find_product_pairs(
        make_conformed_df(spark, map(order, [range(64_000), *pairs]))
    )
    assert_rows(result_df.select("product_a", "product_b"), pairs)


def test_bulk_orders_count_every_pair(spark):
    actions_df = make_conformed_df(
        spark, [order(range(100)), order(range(3, 20_000)), order([])]
    )
    assert_rows(
        find_product_pairs(actions_df),
        [(a, b, 2, 2, 2, 1.0) for a, b in combinations(range(3, 100), 2)],
    )


@pytest.mark.parametrize("threshold", [0.2, 0.5, 0.8, 1.0])
def test_similarity_join_matches_brute_force_jaccard(spark, threshold):
    rng, sets = random.Random(1), []
    for size in [1, 2, 5, 6, 9, 10, 11, 20, 35, 80]:
        base = rng.sample(range(120), size)
        for fraction in (1, 1, 0.9, 0.75, 0.67, 0.5):
            extra = rng.sample(
                range(120), rng.choice([0, size - round(fraction * size)])
            )
            sets.append({*rng.sample(base, round(fraction * size)), *extra})
    expected = [
        (a, b, len(set_a & set_b), len(set_a & set_b) / len(set_a | set_b))
        for (a, set_a), (b, set_b) in combinations(enumerate(sets), 2)
        if set_a and len(set_a & set_b) / len(set_a | set_b) >= threshold
    ]
    members = [(set_id, item) for set_id, items in enumerate(sets) for item in items]
    df = spark.createDataFrame(members * 2, "owner bigint, item bigint")
    assert_rows(find_similar_sets(df, threshold, large_set=15), expected)


def test_small_sets_of_frequent_items_generate_few_candidate_pairs(spark, monkeypatch):
    def spy_join(small, large):
        candidate_dfs.append(original_join(small, large))
        return candidate_dfs[0]

    candidate_dfs = []
    original_join = similarity._join_in_blocks
    monkeypatch.setattr(similarity, "_join_in_blocks", spy_join)
    rng = random.Random(0)
    sets = [sorted(rng.sample(range(60), 5)) for _ in range(8_000)]
    ids_by_subset = defaultdict(list)
    for set_id, items in enumerate(sets):
        for subset in combinations(items, 4):
            ids_by_subset[subset].append(set_id)
    expected = {
        pair for set_ids in ids_by_subset.values() for pair in combinations(set_ids, 2)
    }

    members = [(set_id, item) for set_id, items in enumerate(sets) for item in items]
    result_df = find_similar_sets(
        spark.createDataFrame(members, "owner bigint, item bigint"), 0.5
    )
    assert_rows(result_df.select("owner_a", "owner_b"), expected)
    # Using single items as the join key would generate 3.66 million candidate pairs.
    assert candidate_dfs[0].filter("small < large").count() < 3_660_000 / 5


def test_skewed_join_key_is_split_into_blocks(spark):
    skewed_df = spark.range(1_000).selectExpr("id", "7 AS key", "1 AS items")
    sides = (skewed_df.withColumnRenamed("id", side) for side in ("small", "large"))
    sizes = dict(
        to_tuples(similarity._join_in_blocks(*sides).groupBy("block").count())
    ).values()
    assert sum(sizes) == 1_000_000 and max(sizes) < 200_000
