"""Tests for detecting click fraud that the daily threshold alone misses."""

from itertools import accumulate

from shoptrail.operators import bans
from shoptrail.operators.ad_log import parse_clicks
from tests.support import assert_rows, make_df, line, messages


def clicks(spark, lines):
    return parse_clicks(make_df(spark, "ads_log", messages(lines)))


def test_multi_ad_offenders_are_flagged_unless_per_ad_threshold_is_reached(spark):
    counts_by_user = {"spread": [99, 1], "banned": [100, 5], "modest": [50, 49]}
    lines = [
        line(user, ad)
        for user, ad_counts in counts_by_user.items()
        for ad, count in enumerate(ad_counts)
        for _ in range(count)
    ]
    assert_rows(
        bans.find_multi_ad_offenders(clicks(spark, lines)),
        [("spread", "2019-07-20", 100, 2, 99)],
    )


def test_periodic_click_detection_tolerates_jitter_and_duplicates(spark):
    intervals_by_user = {
        "timer": [1_000, 1_100] * 10 + [1_000],
        "too brief": [1_000] * 20,
        "too uneven": [1_000, 1_200] * 20,
        "mostly human": [1_000] * 21 + [5_000, 90_000] * 10,
    }
    lines = [
        line(user, millis=millis)
        for user, intervals in intervals_by_user.items()
        for millis in accumulate(intervals, initial=0)
    ]
    assert_rows(
        bans.find_periodic_clickers(clicks(spark, lines * 2)), [("timer", 22, 20, 1.05)]
    )
