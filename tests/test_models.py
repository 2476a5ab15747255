"""Evaluate the models on held-out data and check for data leakage."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.recommendation import ALS
from pyspark.sql.functions import col

from shoptrail.models.embeddings import embed_products
from shoptrail.models.forecast import forecast_category_clicks
from shoptrail.models.recommendations import recommend
from shoptrail.models.segments import segment_shoppers
from shoptrail.plans import predictions
from shoptrail.plans.inputs import MODEL_CUTOFF, Shop
from shoptrail.plans.inputs_sql import WITH_ACTIONS, WITH_CLICKS
from tests.support import (
    NOON,
    make_action,
    assert_matches_sql,
    assert_rows,
    make_conformed_df,
    line,
    messages,
    read_rows,
    run_sql,
    to_tuples,
    write_shop,
)

CUTOFF = f"DATE '{MODEL_CUTOFF}'"

SESSIONS_TO_SCORE = f"""{WITH_ACTIONS}
SELECT session_id, first_order IS NOT NULL AS ordered
FROM (SELECT session_id, min(action_time) AS start,
             min(action_time) FILTER (kind = 'order') AS first_order
      FROM actions WHERE session_id IS NOT NULL GROUP BY ALL)
WHERE start >= {CUTOFF} AND (first_order IS NULL OR first_order > start + INTERVAL 60 SECOND)"""

USERS_TO_SCORE = f"""{WITH_ACTIONS}
SELECT user_id, bool_or(date BETWEEN {CUTOFF} AND {CUTOFF} + 6) AS returned
FROM actions WHERE user_id IS NOT NULL GROUP BY ALL HAVING min(date) < {CUTOFF}"""

CLICKERS_TO_SCORE = f"""{WITH_CLICKS}
SELECT user_id, count(*) AS click_count,
       user_id IN (SELECT user_id FROM manual_bans) AS banned_later
FROM clicks
ANTI JOIN (FROM manual_bans WHERE added_at IS NULL OR epoch(added_at) < epoch({CUTOFF}))
    USING (user_id)
GROUP BY user_id"""

MOVES_IN_CONTEXT = f"""{WITH_ACTIONS}
SELECT lag(page_id) OVER (PARTITION BY session_id ORDER BY step), page_id, next_page_id,
       action_time + to_seconds(dwell) < {CUTOFF}
FROM trails QUALIFY next_page_id IS NOT NULL"""

PRODUCT_CLICKS = f"""{WITH_ACTIONS}
SELECT DISTINCT user_id, click_product_id, date < {CUTOFF} FROM actions
WHERE click_product_id > -1 AND user_id IS NOT NULL AND date IS NOT NULL"""

CLASSIFIERS = [
    pytest.param(
        predictions.session_order_propensity, SESSIONS_TO_SCORE, 0.58, id="orders"
    ),
    pytest.param(predictions.user_return_prediction, USERS_TO_SCORE, 0.7, id="returns"),
    pytest.param(predictions.ad_fraud_scores, CLICKERS_TO_SCORE, 0.75, id="fraud"),
]


@pytest.fixture(params=["hostile_shop", "sample_shop"])
def shop(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def shop_with_another_future(sample_shop, tmp_path_factory):
    """Copy the sample data, dropping post-cutoff bans and half the sessions' post-cutoff actions."""
    cutoff = str(MODEL_CUTOFF)
    actions = [
        row
        for row in read_rows(sample_shop, "user_visit_action")
        if (row["session_id"] or "") < "8"
        or min(row["date"] or "", row["action_time"] or "") < cutoff
    ]
    bans = [
        row
        for row in read_rows(sample_shop, "manual_bans")
        if row["added_at"] is None or row["added_at"].date() < MODEL_CUTOFF
    ]
    return write_shop(
        tmp_path_factory.mktemp("future"),
        user_visit_action=actions,
        manual_bans=bans,
        ads_log=read_rows(sample_shop, "ads_log"),
    )


def area_under_curve(labels, scores):
    ranks = pd.Series(scores).rank().to_numpy()
    labels = np.array(labels)
    positives = labels.sum()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


@pytest.mark.parametrize(("job", "subjects", "least_area"), CLASSIFIERS)
def test_classifiers_meet_min_auc_on_held_out_data(
    spark, sample_shop, job, subjects, least_area
):
    scored_df = job(spark, sample_shop)
    assert_matches_sql(scored_df.drop("score"), sample_shop, subjects)
    *_, labels, scores = zip(*to_tuples(scored_df))
    assert area_under_curve(labels, scores) >= least_area


@pytest.mark.parametrize(("job", "subjects", "least_area"), CLASSIFIERS)
def test_classifiers_score_every_row_on_dirty_data(
    spark, hostile_shop, job, subjects, least_area
):
    scored_df = job(spark, hostile_shop)
    assert_matches_sql(scored_df.drop("score"), hostile_shop, subjects)
    assert all(0 <= score <= 1 for *_, score in to_tuples(scored_df))


@pytest.mark.parametrize(
    ("job", "outcome"),
    [
        (predictions.user_return_prediction, "returned"),
        (predictions.ad_fraud_scores, "banned_later"),
        (predictions.category_click_forecast, "actual_clicks"),
        (predictions.product_recommendations, "none"),
    ],
)
def test_no_post_cutoff_data_leakage(
    spark, sample_shop, shop_with_another_future, job, outcome
):
    expected = to_tuples(job(spark, sample_shop).drop(outcome))
    assert_rows(job(spark, shop_with_another_future).drop(outcome), expected)


def test_no_leakage_between_held_out_sessions(
    spark, sample_shop, shop_with_another_future
):
    def score_unchanged_sessions(data_dir):
        scored_df = predictions.session_order_propensity(spark, data_dir)
        return scored_df.where(col("session_id") < "8")

    expected = to_tuples(score_unchanged_sessions(sample_shop))
    assert_rows(score_unchanged_sessions(shop_with_another_future), expected)


def test_next_page_prediction_counts_match_sql_and_accuracy_is_near_baseline(
    spark, shop
):
    transitions = Counter(to_tuples(run_sql(shop, MOVES_IN_CONTEXT)))
    train = defaultdict(Counter)
    test = defaultdict(Counter)
    for (prev_page, page, target, is_training), count in transitions.items():
        (train[page] if is_training else test[prev_page, page])[target] += count
    rows = to_tuples(predictions.next_page_prediction(spark, shop))

    assert Counter(row[:2] for row in rows) == Counter(test.keys())
    baseline_hits = 0
    for prev_page, page, predicted, test_count, correct_count in rows:
        targets = test[prev_page, page]
        assert (test_count, correct_count) == (targets.total(), targets[predicted])
        assert any(predicted in seen for seen in train.values())
        baseline_hits += targets[
            max(sorted(train[page]), key=train[page].get, default=None)
        ]
    assert sum(row[-1] for row in rows) >= 0.95 * baseline_hits


def test_recommendations_beat_popularity_baseline(spark, sample_shop):
    train, test = defaultdict(set), defaultdict(set)
    for user, product, is_training in to_tuples(run_sql(sample_shop, PRODUCT_CLICKS)):
        (train if is_training else test)[user].add(product)
    popularity = Counter(product for products in train.values() for product in products)
    most_popular = sorted(
        popularity, key=lambda product: (-popularity[product], product)
    )
    baseline_hits = sum(
        len(
            test[user].intersection(
                [item for item in most_popular if item not in seen][:10]
            )
        )
        for user, seen in train.items()
    )
    rows = to_tuples(predictions.product_recommendations(spark, sample_shop))
    assert Counter(row[0] for row in rows) == dict.fromkeys(train, 10)
    assert (
        sum(product in test[user] for user, _, product, _ in rows)
        >= 1.5 * baseline_hits
    )


def test_recommendations_match_brute_force_scoring(spark):
    rng = random.Random(0)
    history = {
        user: set(rng.choices(range(70), range(70, 0, -1), k=user))
        for user in range(1, 40)
    }
    history |= {100: set(range(70)), 101: set(range(67))}
    actions = [
        make_action(
            user_id=str(user), click_product_id=product, click_category_id=product % 3
        )
        for user, products in history.items()
        for product in products
    ]
    popularity = Counter(
        product for products in history.values() for product in products
    )
    category_totals = Counter(product % 3 for product in popularity.elements())

    expected = []
    for user, seen in history.items():
        affinity = Counter(product % 3 for product in seen)
        scores = {
            item: affinity[item % 3] * (n / category_totals[item % 3])
            + 5 * (n / len(actions))
            for item, n in sorted(popularity.items())
            if item not in seen
        }
        top_k = sorted(scores, key=scores.get, reverse=True)[:10]
        expected += [
            (user, rank, item, scores[item]) for rank, item in enumerate(top_k, start=1)
        ]
    assert_rows(recommend(make_conformed_df(spark, actions * 2)), expected)


def test_forecast_beats_seasonal_naive_baseline(spark, sample_shop):
    query = f"{WITH_ACTIONS} SELECT click_category_id, date FROM actions WHERE kind = 'click'"
    counts = Counter(row for row in to_tuples(run_sql(sample_shop, query)) if row[1])
    forecast_df = predictions.category_click_forecast(spark, sample_shop)
    train_categories = {category for category, day in counts if day < MODEL_CUTOFF}
    week = [MODEL_CUTOFF + timedelta(days) for days in range(7)]
    assert_rows(
        forecast_df.drop("forecast_clicks"),
        [
            (category, day, counts[category, day])
            for category in train_categories
            for day in week
        ],
    )
    rows = to_tuples(forecast_df)
    error = sum(abs(actual - predicted) for *_, actual, predicted in rows)
    naive_error = sum(
        abs(actual - counts[key, day - timedelta(7)]) for key, day, actual, _ in rows
    )
    assert error < naive_error


def test_forecast_tracks_traffic_growth(spark):
    seasonality = [1, 1, 1, 1, 2, 3, 3]
    actions = [
        make_action(date=str(MODEL_CUTOFF + timedelta(day - 14)), click_category_id=5)
        for day, clicks in enumerate(
            seasonality + [3 * clicks for clicks in seasonality]
        )
        for _ in range(clicks)
    ]
    forecast_df = forecast_category_clicks(
        make_conformed_df(spark, actions), MODEL_CUTOFF
    )
    assert_rows(
        forecast_df.select("date", "forecast_clicks"),
        [
            (MODEL_CUTOFF + timedelta(day), 3.0 * clicks)
            for day, clicks in enumerate(seasonality)
        ],
    )


def test_click_weights_decay_with_age_but_stay_positive(spark):
    actions = [
        make_action(
            date=str(MODEL_CUTOFF - timedelta(weeks=weeks)), click_category_id=weeks
        )
        for weeks in (1, 5, 500)
    ]
    forecast_df = forecast_category_clicks(
        make_conformed_df(spark, actions), MODEL_CUTOFF, horizon_days=1
    )
    by_age = dict(to_tuples(forecast_df.select("category_id", "forecast_clicks")))
    assert by_age[1] == pytest.approx(4 * by_age[5]) and by_age[5] > by_age[500] > 0


def category_shares(data_dir):
    query = f"{WITH_ACTIONS} SELECT user_id, click_category_id FROM actions WHERE kind = 'click'"
    rows = [row for row in to_tuples(run_sql(data_dir, query)) if row[0] is not None]
    counts = pd.crosstab(*map(list, zip(*rows)))
    counts = counts[counts.sum(axis=1) >= 5]
    return counts.sum(axis=1), counts.div(counts.sum(axis=1), axis=0)


def check_centroid_distances(segments_df, data_dir):
    """Verify counts and distances; return each user's squared distance to own and all centroids."""
    click_counts, shares = category_shares(data_dir)
    actual = segments_df.toPandas().set_index("user_id").sort_index()
    assert actual.click_count.to_dict() == click_counts.to_dict()
    centroids = shares.groupby(actual.segment).mean()
    dists = ((shares.to_numpy() - centroids.loc[actual.segment].to_numpy()) ** 2).sum(
        axis=1
    )
    assert actual.distance.to_numpy() == pytest.approx(dists, abs=1e-9)
    return dists, ((shares.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)


def test_segments_are_compact_and_non_empty(spark, sample_shop):
    dists, all_dists = check_centroid_distances(
        predictions.shopper_segments(spark, sample_shop), sample_shop
    )
    _, shares = category_shares(sample_shop)
    assert all_dists.shape[1] == 8
    assert np.mean(dists <= all_dists.min(axis=1) + 1e-12) >= 0.95
    assert dists.sum() <= 0.85 * ((shares - shares.mean()) ** 2).to_numpy().sum()


def test_centroid_distances_are_exact_on_edge_cases(spark, hostile_shop):
    check_centroid_distances(
        segment_shoppers(Shop(spark, hostile_shop).actions()), hostile_shop
    )


def test_high_cardinality_categories_get_distinct_feature_indices(spark, monkeypatch):
    def spy_fit(estimator, features_df):
        features.extend(row.features for row in features_df.collect())
        return original_fit(estimator, features_df)

    features, original_fit = [], KMeans.fit
    monkeypatch.setattr(KMeans, "fit", spy_fit)
    clicks = [
        make_action(user_id=str(n // 5), click_category_id=n * 2**33)
        for n in range(600)
    ]
    assert segment_shoppers(make_conformed_df(spark, clicks)).count() == 120
    assert sorted(index for vector in features for index in vector.indices) == list(
        range(600)
    )


def test_segmentation_handles_fewer_shoppers_than_segments(spark):
    actions_df = make_conformed_df(spark, [make_action(click_category_id=3)] * 5)
    assert_rows(segment_shoppers(actions_df), [(1, 5, 0, 0.0)])


def test_embeddings_separate_held_out_transitions_from_random_pairs(spark, sample_shop):
    train_df = Shop(spark, sample_shop).actions().where(col("date") < MODEL_CUTOFF)
    vectors = {
        product: np.array(vector)
        for product, _, vector in to_tuples(embed_products(train_df))
    }
    held_out_query = f"""{WITH_ACTIONS}
        SELECT click_product_id, lead(click_product_id) OVER (
            PARTITION BY session_id ORDER BY action_time, click_product_id)
        FROM actions WHERE click_product_id > -1 AND action_time >= {CUTOFF} ORDER BY ALL"""
    positives = [
        (a, b)
        for a, b in to_tuples(run_sql(sample_shop, held_out_query))
        if a != b and {a, b} <= vectors.keys()
    ]
    sources, targets = zip(*positives)
    negatives = zip(sources, random.Random(0).sample(targets, len(targets)))
    scores = [vectors[a] @ vectors[b] for a, b in [*positives, *negatives]]
    assert (
        area_under_curve([True] * len(positives) + [False] * len(positives), scores)
        >= 0.85
    )


def test_every_clicked_product_gets_a_unit_vector(spark, hostile_shop):
    embeddings_df = predictions.product_embeddings(spark, hostile_shop)
    query = """
        SELECT DISTINCT click_product_id AS product_id
        FROM user_visit_action WHERE product_id > -1"""
    assert_matches_sql(embeddings_df.select("product_id"), hostile_shop, query)
    for *_, vector in to_tuples(embeddings_df):
        assert np.linalg.norm(vector) == pytest.approx(1, abs=1e-5)


def generate_browsing_sessions():
    """Generate six-click sessions, each drawn from one of 64 groups of 20 products."""
    rng = random.Random(0)
    return [[i % 64 * 20 + rng.randrange(20) for _ in range(6)] for i in range(1_920)]


def run_als_embedding(spark, monkeypatch, category_fn):
    """Embed the test sessions via the large-input path; return (result, ratings, block count)."""
    captured, original_fit = [], ALS.fit

    def spy_fit(als, ratings_df):
        captured.extend([to_tuples(ratings_df), als.getNumItemBlocks()])
        return original_fit(als, ratings_df)

    monkeypatch.setattr(ALS, "fit", spy_fit)
    monkeypatch.setattr("shoptrail.models.embeddings.PLACED_FROM", 1)
    clicks = [
        make_action(
            i,
            session_id=str(session_id),
            click_product_id=item,
            click_category_id=category_fn(item),
        )
        for session_id, session in enumerate(generate_browsing_sessions())
        for i, item in enumerate(session)
    ]
    duplicates = clicks[::7]
    return (
        embed_products(make_conformed_df(spark, clicks + duplicates), iterations=1),
        *captured,
    )


def test_co_viewed_products_share_an_als_block(spark, monkeypatch):
    # Each product group spans two categories whose IDs are far apart.
    _, ratings, num_blocks = run_als_embedding(
        spark, monkeypatch, lambda x: x // 20 + x % 2 * 64
    )
    user_block_pairs = {(user, item % num_blocks) for user, item, _ in ratings}
    assert len(user_block_pairs) < 1.2 * (64 + num_blocks) * 20


def test_uncategorized_products_fill_blocks_evenly_and_keep_all_contexts(
    spark, monkeypatch
):
    result_df, ratings, num_blocks = run_als_embedding(
        spark, monkeypatch, lambda _: None
    )
    cooccurrences = Counter(
        (product, context)
        for session in generate_browsing_sessions()
        for i, product in enumerate(session)
        for context in session[max(i - 2, 0) : i + 3]
        if context != product
    )
    totals = Counter(product for product, _ in cooccurrences.elements())
    assert_rows(result_df.select("product_id", "context_count"), list(totals.items()))
    expected = np.log1p(sorted([*cooccurrences.values(), *[1] * len(totals)]))
    assert np.allclose(sorted(rating for *_, rating in ratings), expected)
    assert set(ratings) == {(item, user, rating) for user, item, rating in ratings}
    block_sizes = Counter(user % num_blocks for user, *_ in ratings)
    assert max(block_sizes.values()) < 2 * len(ratings) / num_blocks


def test_anomaly_detection_flags_ad_spikes_but_not_site_wide_peaks(spark, tmp_path):
    rng, hour_ms = random.Random(0), 3_600_000
    lines = [
        line(
            rng.randrange(10_000),
            rng.choice("1112345"),
            hour * hour_ms,
            rng.choice("abc"),
        )
        for hour in range(48)
        for _ in range(1_500 if hour == 20 else 150)
    ]
    lines += [
        line(f"gang {n}", "2", hour * hour_ms, "a")
        for hour in (30, 31, 32)
        for n in range(80)
    ]
    lines += [line("robot", "3", 40 * hour_ms, "b")] * 90
    spikes_df = predictions.ad_traffic_anomalies(
        spark, write_shop(tmp_path, ads_log=messages(lines))
    )
    start = NOON.replace(tzinfo=None)
    assert_rows(
        spikes_df.select("ad_id", "area", "hour_start", "pattern"),
        [("2", "a", start + timedelta(hours=hour), "spread") for hour in (30, 31, 32)]
        + [("3", "b", start + timedelta(hours=40), "single_user")],
    )
