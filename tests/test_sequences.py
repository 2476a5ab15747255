"""Sequence operators match pure-Python reference implementations regardless of time bucketing."""

import random
from collections import defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shoptrail.functions.times import time_bucket
from shoptrail.operators import sequences, trails
from tests.support import make_action, assert_rows, make_conformed_df

SCHEMA = "key string, clock bigint, value bigint"
SLICE_LENGTHS = [1, 7, 1_000]


@pytest.fixture(params=[1, 30, 10_000], ids=["all busy", "one busy", "none busy"])
def any_route(request, busy_from):
    busy_from(request.param)


def random_rows(seed, count=150):
    rng = random.Random(seed)
    keys = ["hot"] * 5 + [None, "", "a"] + [f"rare {i}" for i in range(4)]
    rows = {
        (rng.choice(keys), rng.randint(-40, 40), rng.randrange(3)) for _ in range(count)
    }
    return sorted(rows, key=repr)


def group_and_sort_by_key(rows):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[1:]):
        groups[row[0]].append(row)
    return groups.values()


@pytest.mark.parametrize("slice_length", SLICE_LENGTHS)
def test_lead_lag_crosses_multiple_bucket_boundaries(spark, any_route, slice_length):
    rows, offsets = random_rows(1), [-2, -1, 1, 3]
    expected = [
        (*row, *(group[i + n][2] if 0 <= i + n < len(group) else None for n in offsets))
        for group in group_and_sort_by_key(rows)
        for i, row in enumerate(group)
    ]
    null_ts_rows = [("hot", None, 1), ("hot", None, 2)]
    result_df = sequences.with_lead_lag(
        spark.createDataFrame(rows + null_ts_rows, SCHEMA).withColumn("copies", lit(1)),
        ["key"],
        ["clock", "value"],
        {f"near_{index}": ("value", offset) for index, offset in enumerate(offsets)},
        slice_length,
    )
    expected += [(*row, None, None, None, None) for row in null_ts_rows]
    assert_rows(result_df.drop("copies"), expected)


@pytest.mark.parametrize("slice_length", SLICE_LENGTHS)
def test_running_sum_accumulates_across_buckets(spark, slice_length):
    rows = random_rows(2)
    expected = [
        (*row, total)
        for group in group_and_sort_by_key(rows)
        for row, total in zip(group, accumulate(value for *_, value in group))
    ]
    bucket = time_bucket(col("clock"), slice_length)
    df = spark.createDataFrame(rows, SCHEMA)
    order_by = ["clock", "value"]
    result_df = sequences.with_running_aggregate(
        df, ["key"], order_by, bucket, F.sum, "value", "sum"
    )
    assert_rows(result_df, expected)


@pytest.mark.parametrize("slice_length", SLICE_LENGTHS)
@pytest.mark.parametrize(("direction", "sign"), [("backward", 1), ("forward", -1)])
def test_asof_join_matches_nearest_row_and_breaks_ties_by_smallest_value(
    spark, any_route, direction, sign, slice_length
):
    left = random_rows(3) * 2
    right = random_rows(4, count=50)

    def find_nearest(key, left_ts):
        candidates = [
            (sign * (left_ts - ts), value, ts) for k, ts, value in right if k == key
        ]
        _, value, ts = min(
            (c for c in candidates if c[0] >= 0), default=(0, None, None)
        )
        return ts, value

    null_ts_row = ("hot", None, 0)
    result_df = sequences.asof_join(
        spark.createDataFrame([*left, null_ts_row], SCHEMA),
        spark.createDataFrame([*right, null_ts_row], SCHEMA),
        ["key"],
        "clock",
        direction,
        slice_length,
    )
    expected = [(*row, *find_nearest(*row[:2])) for row in left] + [
        (*null_ts_row, None, None)
    ]
    assert_rows(
        result_df.select("key", "clock", "value", "match.*").toDF(*"abcde"), expected
    )


def test_sessionize_splits_only_when_inactivity_exceeds_gap(spark, any_route):
    spans = [
        (0, 0),
        (10, 10),
        (21, 90),
        (35, 35),
        (70, 70),
        (100, 100),
        (111, 111),
        (-11, -11),
    ]
    df = spark.createDataFrame(
        [(None, *span) for span in spans], "key int, first int, last int"
    )
    result_df = sequences.sessionize(df, ["key"], "first", "last", gap=10)
    assert_rows(
        result_df.groupBy("run_number", "run_start", "run_end").count(),
        [(1, -11, -11, 1), (2, 0, 10, 2), (3, 21, 100, 4), (4, 111, 111, 1)],
    )


def test_ordered_funnel_allows_repeated_pages_and_long_gaps(spark, any_route):
    views_by_session = {
        "copies": [(0, 1), (0, 1), (9_000, 2), (90_000, 1)],
        "detours": [(0, 2), (1, 1), (4_000, 9), (8_000, 1), (8_001, 1)],
        None: [(5, 2), (5, 1)],
    }
    actions = [
        make_action(offset_seconds, session_id=session_id, page_id=page)
        for session_id, page_views in views_by_session.items()
        for offset_seconds, page in page_views
    ]
    assert_rows(
        trails.compute_ordered_funnel(
            make_conformed_df(spark, actions), [1, 1, 2, 1, 3, 4]
        ),
        [
            (1, 1, 3, None),
            (2, 1, 2, 2 / 3),
            (3, 2, 1, 0.5),
            (4, 1, 1, 1.0),
            (5, 3, 0, 0.0),
            (6, 4, 0, None),
        ],
    )
