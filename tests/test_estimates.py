"""Tests that compare approximate aggregations with exact results."""

import pytest

from shoptrail.plans import estimates, estimates_sql
from tests.support import (
    make_action,
    assert_matches_sql,
    run_sql,
    to_tuples,
    write_shop,
)


@pytest.fixture(params=["hostile_shop", "sample_shop"])
def shop(request):
    return request.getfixturevalue(request.param)


def pair_estimates_with_exact(result_df, data_dir, exact_sql):
    """Return (estimated, exact) values per row, asserting that the two-column keys match."""
    approx_rows = sorted(to_tuples(result_df))
    exact_rows = sorted(to_tuples(run_sql(data_dir, exact_sql)))
    assert [row[:2] for row in approx_rows] == [row[:2] for row in exact_rows]
    return [(approx[2:], exact[2:]) for approx, exact in zip(approx_rows, exact_rows)]


def test_category_visitors_are_close(spark, shop):
    result_df = estimates.approx_category_visitors(spark, shop)
    for approx, exact in pair_estimates_with_exact(
        result_df, shop, estimates_sql.EXACT_CATEGORY_VISITORS
    ):
        assert approx == pytest.approx(exact, rel=0.03)


def test_ad_reach_is_close_and_clicks_are_exact(spark, shop):
    result_df = estimates.approx_ad_reach(spark, shop)
    for approx, exact in pair_estimates_with_exact(
        result_df, shop, estimates_sql.EXACT_AD_REACH
    ):
        assert approx[0] == exact[0]
        assert approx == pytest.approx(exact, rel=0.03)


def test_audience_overlaps_are_close(spark, shop):
    result_df = estimates.approx_audience_overlap(spark, shop)
    for approx, exact in pair_estimates_with_exact(
        result_df, shop, estimates_sql.EXACT_AUDIENCE_OVERLAP
    ):
        assert approx == pytest.approx(exact, abs=0.04 * exact[0])
        assert 0 <= approx[1] <= approx[0]


def test_audience_overlaps_are_close_in_sketch_estimation_mode(spark, tmp_path):
    audiences = {1: range(60_000), 2: range(40_000, 90_000), 3: range(100_000, 130_000)}
    actions = [
        {"user_id": str(user_id), "page_id": 1, "click_category_id": category_id}
        for category_id, user_ids in audiences.items()
        for user_id in user_ids
    ]
    test_audience_overlaps_are_close(
        spark, write_shop(tmp_path, user_visit_action=actions)
    )


def test_dwell_quantiles_are_exact(spark, shop):
    result_df = estimates.approx_dwell_quantiles(spark, shop)
    assert_matches_sql(result_df, shop, estimates_sql.EXACT_DWELL_QUANTILES)


def test_heavy_searches_are_all_found_and_light_ones_are_not(spark, shop):
    exact_counts = dict(to_tuples(run_sql(shop, estimates_sql.EXACT_SEARCH_COUNTS)))
    heavy_hitters = dict(to_tuples(estimates.approx_heavy_searches(spark, shop)))
    total = sum(exact_counts.values())
    assert {
        term for term, count in exact_counts.items() if count >= 0.002 * total
    } <= heavy_hitters.keys()
    for term, estimate in heavy_hitters.items():
        assert exact_counts[term] >= 0.001 * total
        assert abs(estimate - exact_counts[term]) <= 0.001 * total


def test_heavy_hitter_is_detected_when_long_tail_exceeds_sketch_capacity(
    spark, tmp_path
):
    keywords = ["needle" if i % 500 == 0 else f"hay {i}" for i in range(100_000)]
    actions = [make_action(search_keyword=keyword) for keyword in keywords]
    data_dir = write_shop(tmp_path, user_visit_action=actions)
    test_heavy_searches_are_all_found_and_light_ones_are_not(spark, data_dir)
