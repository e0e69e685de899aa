"""Evaluate each model against a simple baseline on the holdout period after its training cutoff."""

from __future__ import annotations

import numpy as np
import pytest

from clickloom.models.churn import user_churn_risk
from clickloom.models.forecast import hourly_session_forecast
from clickloom.models.keywords import keyword_category_model
from clickloom.models.next_page import next_page_prediction
from clickloom.models.propensity import session_payment_propensity
from clickloom.models.recommendations import product_recommendations
from clickloom.models.segments import user_interest_segments
from clickloom.sources.versioned import VersionedTable
from tests.support import make_action, run_query, collect_sorted_rows

AUC_SQL = """
    SELECT (avg(place) FILTER (paid = 1) - (sum(paid) + 1) / 2) / sum(1 - paid)
    FROM (
        SELECT paid, (rank() OVER (ORDER BY probability) + count(*) OVER (ORDER BY probability)) / 2 AS place
        FROM scored
    )
"""

CHURN_ERROR_SQL = """
    WITH known AS (
        SELECT user_id, max(ts) FILTER (ts < '2019-11-04') AS latest,
            count(*) FILTER (ts >= '2019-11-04' AND ts < '2019-11-11') = 0 AS stays_away
        FROM user_actions GROUP BY user_id HAVING latest IS NOT NULL
    )
    SELECT count(*) - count(DISTINCT user_id) FILTER (
            epoch(latest) = epoch(last_time) AND stays_away::INT = churned AND probability BETWEEN 0 AND 1
        ),
        avg((probability - churned) ** 2) / var_pop(churned)
    FROM known FULL JOIN scored USING (user_id)
"""

RECOMMENDATION_HITS_SQL = """
    WITH clicks AS (
        SELECT DISTINCT user_id, click_product_id AS product_id, ts < '2019-11-01' AS is_training
        FROM user_actions WHERE click_product_id <> -1
    ),
    training AS (SELECT user_id, product_id FROM clicks WHERE is_training),
    later AS (SELECT user_id, product_id FROM clicks WHERE NOT is_training),
    popular AS (
        SELECT product_id, row_number() OVER (ORDER BY count(*) DESC, product_id) AS place FROM training GROUP BY 1
    ),
    bestsellers AS (
        SELECT user_id, product_id
        FROM (SELECT user_id, unnest(range(1, count(*) + 11)) AS place FROM training GROUP BY user_id)
        JOIN popular USING (place)
        ANTI JOIN training USING (user_id, product_id)
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY place) <= 10
    )
    SELECT (SELECT count(DISTINCT user_id) FROM suggested JOIN later USING (user_id, product_id)),
        (SELECT count(DISTINCT user_id) FROM bestsellers JOIN later USING (user_id, product_id)),
        (SELECT count(*) FROM suggested JOIN training USING (user_id, product_id)),
        (SELECT count(*) FROM bestsellers) - (SELECT count(DISTINCT (user_id, product_id)) FROM suggested)
"""

NEXT_PAGE_HITS_SQL = """
    WITH moves AS (
        SELECT *, min(ts) OVER (PARTITION BY session_id) < '2019-11-01' AS is_training FROM page_moves
        QUALIFY next_page IS NOT NULL
    ),
    usual AS (
        SELECT page_id, next_page AS usual_page FROM moves WHERE is_training GROUP BY page_id, next_page
        QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY count(*) DESC, next_page) = 1
    )
    SELECT count(*) FILTER (predicted_page_id = next_page) / count(*),
        count(*) FILTER (usual_page = next_page) / count(*),
        count(*) FILTER (next_page IS DISTINCT FROM next_page_id OR predicted_page_id IS NULL)
    FROM (SELECT * FROM moves WHERE NOT is_training)
    FULL JOIN predicted USING (session_id, step_no, page_id)
    LEFT JOIN usual USING (page_id)
"""

KEYWORD_HITS_SQL = """
    WITH searches AS (
        SELECT session_id, ts, max(search_keyword) AS keyword
        FROM session_actions WHERE search_keyword <> '' GROUP BY ALL
    ),
    examples AS (
        SELECT keyword, click_category_id AS clicked, c.ts < '2019-11-01' AS is_training
        FROM session_actions c ASOF JOIN searches s ON c.session_id = s.session_id AND c.ts > s.ts
        WHERE click_category_id <> -1
    ),
    usual AS (
        SELECT keyword, clicked AS usual FROM examples WHERE is_training
        GROUP BY GROUPING SETS ((keyword, clicked), clicked)
        QUALIFY row_number() OVER (PARTITION BY keyword ORDER BY count(*) DESC, clicked) = 1
    ),
    tests AS (SELECT *, count(*) OVER (PARTITION BY keyword) AS examples FROM examples WHERE NOT is_training)
    SELECT seen, count(*) FILTER (category_id = clicked),
        count(*) FILTER (coalesce(usual, (SELECT usual FROM usual WHERE keyword IS NULL)) = clicked),
        count(*) FILTER (examples IS DISTINCT FROM test_examples OR seen <> (usual IS NOT NULL))
    FROM tests FULL JOIN classified USING (keyword) LEFT JOIN usual USING (keyword)
    GROUP BY seen
    ORDER BY seen
"""

FORECAST_ERRORS_SQL = """
    WITH traffic AS (
        SELECT city_id, epoch_ms(ts) // 3600000 AS hour, count(DISTINCT session_id) AS sessions
        FROM session_actions GROUP BY ALL
    ),
    hours AS (SELECT *, epoch_ms(hour_start) // 3600000 AS hour FROM forecast)
    SELECT sqrt(avg((forecast_sessions - actual_sessions) ** 2)),
        sqrt(avg((coalesce(earlier.sessions, 0) - actual_sessions) ** 2)),
        count(*) FILTER (actual_sessions = coalesce(actual.sessions, 0) AND forecast_sessions >= 0)
            / (SELECT count(*) FROM city_info)
    FROM hours
    LEFT JOIN traffic actual USING (city_id, hour)
    LEFT JOIN traffic earlier ON earlier.city_id = hours.city_id AND earlier.hour = hours.hour - 168
"""


def test_payment_propensity_meets_auc_threshold(spark, large_source):
    [(auc,)] = run_query(
        large_source, AUC_SQL, scored=session_payment_propensity(spark, large_source)
    )
    assert auc >= 0.57


def test_recommendations_exclude_clicked_products_and_beat_popularity_baseline(
    spark, large_source
):
    recommendations_df = product_recommendations(spark, large_source)
    [(hits, baseline_hits, already_clicked, missing)] = run_query(
        large_source, RECOMMENDATION_HITS_SQL, suggested=recommendations_df
    )
    assert (already_clicked, missing) == (0, 0)
    assert hits >= 1.1 * baseline_hits


def test_two_page_context_beats_most_frequent_next_page_baseline(spark, large_source):
    predictions_df = next_page_prediction(spark, large_source)
    [(accuracy, baseline_accuracy, mismatches)] = run_query(
        large_source, NEXT_PAGE_HITS_SQL, predicted=predictions_df
    )
    assert mismatches == 0
    assert accuracy >= baseline_accuracy + 0.03


def test_next_page_predictions_align_with_transitions_in_edge_case_sessions(
    spark, odd_source
):
    [(_, _, mismatches)] = run_query(
        odd_source,
        NEXT_PAGE_HITS_SQL,
        predicted=next_page_prediction(spark, odd_source),
    )
    assert mismatches == 0


def test_keyword_model_generalizes_to_unseen_keywords(spark, large_source):
    unseen, seen = run_query(
        large_source,
        KEYWORD_HITS_SQL,
        classified=keyword_category_model(spark, large_source),
    )
    for (_, hits, baseline_hits, mismatches), min_ratio in ((unseen, 2), (seen, 0.9)):
        assert mismatches == 0
        assert hits >= min_ratio * baseline_hits


@pytest.mark.parametrize("source", ["sample_source", "large_source"])
def test_forecast_beats_seasonal_naive_baseline(spark, request, source):
    source = request.getfixturevalue(source)
    forecast_df = hourly_session_forecast(spark, source)
    [(rmse, baseline_rmse, hours_per_city)] = run_query(
        source, FORECAST_ERRORS_SQL, forecast=forecast_df
    )
    assert hours_per_city == 168
    assert rmse <= 0.9 * baseline_rmse


@pytest.fixture
def many_categories(tables) -> str:
    """Create synthetic users in eight interest segments, with extra clicks spread over 3,000 rare categories."""
    clicks = [
        (user, category)
        for user in range(600)
        for category in [user % 8] * 9 + [*range(8 + user, 3008, 600)]
    ]
    return tables(
        user_visit_action=[
            make_action(user=user, click_category_id=category)
            for user, category in clicks
        ]
    )


@pytest.mark.parametrize("source", ["sample_source", "large_source", "many_categories"])
def test_segments_are_compact_and_centroids_are_saved(spark, request, source, output):
    source = request.getfixturevalue(source)
    assignments = collect_sorted_rows(
        user_interest_segments(spark, source, output=output)
    )
    users, click_counts, segments, distances = map(
        np.array, zip(*assignments, strict=True)
    )
    clicks_sql = "SELECT user_id, click_category_id FROM user_visit_action WHERE user_id <> -1 AND click_category_id <> -1"
    click_users, categories = np.array(run_query(source, clicks_sql)).T
    vectors = np.zeros((len(users), categories.max() + 1))
    np.add.at(vectors, (np.searchsorted(users, click_users), categories), 1)
    assert (vectors.sum(axis=1) == click_counts).all()

    vectors /= click_counts[:, None]
    centroids = np.array(
        [vectors[segments == segment].mean(axis=0) for segment in range(8)]
    )
    centroid_distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[range(len(users)), segments], abs=1e-6
    )
    assert (centroid_distances.argmin(axis=1) == segments).mean() >= 0.98
    assert (distances**2).sum() <= 0.92 * ((vectors - vectors.mean(axis=0)) ** 2).sum()
    for segment, category, size, share in collect_sorted_rows(
        VersionedTable.open(spark, f"{output}/segment_means").read()
    ):
        assert (size, share) == (
            (segments == segment).sum(),
            pytest.approx(centroids[segment, category]),
        )


@pytest.mark.parametrize(
    ("source_name", "most_error"), [("sample_source", 0.96), ("large_source", 0.9)]
)
def test_churn_risk_beats_mean_baseline(spark, request, source_name, most_error):
    source = request.getfixturevalue(source_name)
    [(mismatches, relative_mse)] = run_query(
        source, CHURN_ERROR_SQL, scored=user_churn_risk(spark, source)
    )
    assert mismatches == 0
    assert relative_mse <= most_error
