"""Model tests covering known patterns in synthetic data, data leakage and brute-force reference comparisons."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_seconds

from clickloom.functions.times import DAY, HOUR
from clickloom.models.anomalies import (
    BASELINE_HOURS,
    MIN_BASELINE_HOURS,
    conversion_anomaly_alerts,
    score_hours,
)
from clickloom.models.churn import user_churn_risk
from clickloom.models.click_fraud import ad_click_fraud_score
from clickloom.models.forecast import (
    covered_days,
    hourly_session_forecast,
    forecast_next_week_totals,
)
from clickloom.models.keywords import classify, learn_rules
from clickloom.models.next_page import next_page_prediction
from clickloom.models.propensity import (
    PaymentModel,
    build_first_action_features,
    session_payment_propensity,
)
from clickloom.models.recommendations import (
    PRIOR_CLICKS,
    product_recommendations,
    recommend,
)
from clickloom.sources.frames import create_small_df
from clickloom.sources.tables import read_actions, read_users
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    make_action,
    at,
    make_ad_click,
    make_profile,
    run_query,
    collect_sorted_rows,
)

AFTER_CUTOFF = 30 * DAY


def test_saved_payment_model_scores_new_sessions_without_label_leakage(
    spark, tables, output
):
    train_actions = [
        make_action(f"s{n}", page=n % 2, pay_product_ids="1" if n % 2 else None, user=n)
        for n in range(40)
    ]
    holdout_actions = [
        make_action("browses", AFTER_CUTOFF, user=-1, page=0),
        make_action("hesitates", AFTER_CUTOFF, user=-1, page=1),
        make_action(
            "pays",
            AFTER_CUTOFF,
            user=-1,
            page=1,
            order_product_ids="1",
            pay_product_ids="1",
        ),
        make_action("pays", AFTER_CUTOFF + 1, user=-1, page=0, search_keyword="pot"),
    ]
    source = tables(
        user_visit_action=train_actions + holdout_actions,
        user_info=[make_profile(-1), make_profile(-1, None)],
    )
    scores = collect_sorted_rows(
        session_payment_propensity(spark, source, output=output)
    )
    browsing_score, unpaid_score, paid_score = (
        probability for _, _, probability in scores
    )
    assert 0 < browsing_score < unpaid_score == paid_score < 1

    features_df = build_first_action_features(
        read_actions(spark, source).filter("date > '2019-11'")
    )
    assert (
        collect_sorted_rows(
            PaymentModel.load(spark, output).score(
                features_df, read_users(spark, source)
            )
        )
        == scores
    )


def test_recommendations_match_brute_force_scoring(spark):
    rng = random.Random(1)
    clicks = {(rng.randrange(25), int(40 * rng.random() ** 2)) for _ in range(200)}
    clicks |= {(99, product) for product in range(2, 40)}
    product_counts = Counter(product for _, product in clicks)
    category_counts = Counter(product % 3 for _, product in clicks)
    user_category_counts = Counter((user, product % 3) for user, product in clicks)

    def score(user: int, product: int) -> float:
        return product_counts[product] * (
            user_category_counts[user, product % 3] / category_counts[product % 3]
            + PRIOR_CLICKS / len(clicks)
        )

    rows = [(user, product, product % 3) for user, product in clicks] * 2
    recommendations = collect_sorted_rows(
        recommend(
            create_small_df(
                spark, rows, "user_id int, product_id int, click_category_id int"
            ),
            5,
        )
    )
    for user in {user for user, _ in clicks}:
        expected_scores = sorted(
            (
                score(user, product)
                for product in product_counts
                if (user, product) not in clicks
            ),
            reverse=True,
        )
        assert [
            score(user, product)
            for row_user, _, product in recommendations
            if row_user == user
        ] == pytest.approx(expected_scores[:5])


def test_recommendations_ignore_clicks_after_cutoff(spark, tables):
    actions = [
        make_action(user=1, click_product_id=1),
        make_action(user=2, click_product_id=2),
        make_action(second=AFTER_CUTOFF, user=1, click_product_id=2),
        make_action(second=AFTER_CUTOFF, user=3, click_product_id=3),
    ]
    assert collect_sorted_rows(
        product_recommendations(spark, tables(user_visit_action=actions))
    ) == [(1, 1, 2), (2, 1, 1)]


def test_next_page_prediction_uses_last_two_pages(spark, tables):
    page_paths = {f"a{n}": [1, 5, 2] for n in range(70)} | {
        f"b{n}": [3, 5, 4] for n in range(50)
    }
    train_actions = [
        make_action(session_id, step, page=page)
        for session_id, pages in page_paths.items()
        for step, page in enumerate(pages)
    ]
    holdout_actions = [
        make_action("new", AFTER_CUTOFF + step, page=page)
        for step, page in enumerate([3, 5, 8, 9])
    ]
    predictions = collect_sorted_rows(
        next_page_prediction(
            spark, tables(user_visit_action=train_actions + holdout_actions)
        )
    )
    assert predictions == [
        ("new", 1, 3, 5, 5),
        ("new", 2, 5, 8, 4),
        ("new", 3, 8, 9, 5),
    ]


def test_keyword_variants_get_same_category(spark):
    examples = [
        ("steel pot", 1, 20),
        ("cafe latte", 2, 15),
        ("steel pot", 2, 1),
        ("socks", 3, 30),
    ]
    rules = learn_rules(
        create_small_df(
            spark, examples, "keyword string, category_id int, examples int"
        )
    )
    expected = {" POOT!": 1, "café": 2, "x" * 5000 + " pot": 1, "🎁": 3}
    keywords_df = create_small_df(
        spark, [(keyword,) for keyword in expected], "keyword string"
    )
    assert dict(collect_sorted_rows(classify(keywords_df, rules))) == expected


def test_forecast_follows_weekly_seasonality_and_ignores_holdout_actuals(spark, tables):
    history = [
        make_action(f"s{n}", week * 7 * DAY) for week in range(4) for n in range(5)
    ] * 2
    source = tables(
        user_visit_action=[*history, make_action("new", 28 * DAY + HOUR)],
        city_info=make_edge_case_tables()["city_info"],
    )
    forecast_df = hourly_session_forecast(spark, source).filter(
        "actual_sessions > 0 OR forecast_sessions > 0"
    )
    assert collect_sorted_rows(forecast_df) == [
        (0, at(28 * DAY), 0, 5.0),
        (0, at(28 * DAY + HOUR), 1, 0.0),
    ]


def test_forecast_uses_history_of_any_age(spark, tables):
    history = [
        make_action(f"s{n}", -week * 7 * DAY)
        for week in range(20, 24)
        for n in range(5)
    ]
    source = tables(
        user_visit_action=history, city_info=make_edge_case_tables()["city_info"]
    )
    assert collect_sorted_rows(
        hourly_session_forecast(spark, source).filter("forecast_sessions > 0")
    ) == [(0, at(28 * DAY), 0, 5.0)]


def test_forecast_is_robust_to_isolated_action_before_log_start(spark, tables):
    history = [
        make_action(f"s{n}", day * DAY + n * 900)
        for day in range(-3, 25)
        for n in range(20 + day // 4)
    ]
    source = tables(
        user_visit_action=history, city_info=make_edge_case_tables()["city_info"]
    )
    [total_before] = (
        hourly_session_forecast(spark, source).agg(F.sum("forecast_sessions")).first()
    )
    tables(user_visit_action=[make_action("stray", action_time="2019-10-06 23:59:00")])
    [total_after] = (
        hourly_session_forecast(spark, source).agg(F.sum("forecast_sessions")).first()
    )
    assert total_after == pytest.approx(total_before, rel=0.01)


def test_trend_is_unaffected_by_isolated_actions_and_partial_weeks():
    def forecast_weekly_total(daily_counts: dict[int, int]) -> float:
        return sum(forecast_next_week_totals(covered_days(daily_counts), 42))

    steady_counts = {day: 100 + 10 * (day % 7) for day in range(-28, 0)}
    assert (
        forecast_weekly_total(steady_counts)
        == forecast_weekly_total(steady_counts | {-29: 1, -700: 2})
        == pytest.approx(910)
    )
    assert forecast_weekly_total(steady_counts | {-29: 160, -30: 150}) == pytest.approx(
        910
    )
    assert (
        7 * 1400
        < forecast_weekly_total({day: 1500 + 100 * (day // 7) for day in steady_counts})
        < 7 * 1500
    )


def test_bot_below_blacklist_threshold_gets_highest_fraud_score(spark, tables):
    rng = random.Random(1)
    shopper_clicks = [
        make_ad_click(rng.randrange(3 * DAY), user, rng.randrange(9))
        for user in range(60)
        for _ in range(user % 9)
    ]
    duplicate_clicks = [make_ad_click(user=1) for _ in range(50)]
    bot_clicks = [make_ad_click(20 * i, user=99) for i in range(25)]
    shopper_actions = [
        make_action(user=user) for user in range(60) for _ in range(user % 20)
    ]
    scores_df = ad_click_fraud_score(
        spark,
        tables(
            ad_click_log=shopper_clicks + duplicate_clicks + bot_clicks,
            user_visit_action=shopper_actions,
        ),
    )
    *other_rows, top_row = collect_sorted_rows(
        scores_df.select("fraud_score", "user_id", "blacklisted")
    )
    assert top_row[1:] == (99, False)
    assert other_rows[-1][0] < 0.5 < top_row[0]


def test_click_fraud_features_match_reference_implementation(spark, odd_source):
    clicks_sql = "SELECT DISTINCT user_id, ad_id, epoch_ms(click_time), province_id, city_id FROM ad_clicks"
    click_times = defaultdict(list)
    expected = defaultdict(lambda: (0, 0, 0, 0))
    for user, ad, millis, *_ in sorted(run_query(odd_source, clicks_sql)):
        click_times[user, ad].append(millis)
    for (user, _), times in click_times.items():
        gaps = [later - earlier for earlier, later in pairwise(times)]
        click_count, max_daily_clicks, short_gap_count, regular_gap_count = expected[
            user
        ]
        expected[user] = (
            click_count + len(times),
            max(
                max_daily_clicks,
                *Counter(millis // 86_400_000 for millis in times).values(),
            ),
            short_gap_count + sum(gap <= 60_000 for gap in gaps),
            regular_gap_count
            + sum(10 * abs(gap - prev_gap) <= gap for prev_gap, gap in pairwise(gaps)),
        )
    assert {
        row[0]: row[1:5]
        for row in collect_sorted_rows(ad_click_fraud_score(spark, odd_source))
    } == expected


def test_hourly_z_scores_match_reference_implementation(spark, sample_source):
    hourly_counts_sql = """
        SELECT epoch_ms(ts) // 3600000, count(*), count(*) FILTER (next_page = 2)
        FROM page_moves WHERE page_id = 1 GROUP BY 1 ORDER BY 1
    """
    hourly_counts = run_query(sample_source, hourly_counts_sql)
    expected = []
    for hour, views, hits in hourly_counts:
        baseline = [
            (past_views, past_hits)
            for past_hour, past_views, past_hits in hourly_counts
            if hour - BASELINE_HOURS <= past_hour < hour
        ]
        z_score = None
        if len(baseline) >= MIN_BASELINE_HOURS:
            rate = (sum(past_hits for _, past_hits in baseline) + 0.5) / (
                sum(past_views for past_views, _ in baseline) + 1
            )
            variance = sum(
                (past_hits - rate * past_views) ** 2 / past_views
                for past_views, past_hits in baseline
            ) / (len(baseline) - 1)
            z_score = pytest.approx(
                (hits - rate * views)
                / math.sqrt(views * max(variance, rate * (1 - rate)))
            )
        expected.append((hour * HOUR, views, hits, z_score))
    scored_df = conversion_anomaly_alerts(spark, sample_source, flow=[1, 2])
    assert (
        collect_sorted_rows(
            scored_df.select(
                unix_seconds("hour_start"), "view_count", "hit_count", "z_score"
            )
        )
        == expected
    )


def test_only_anomalous_hours_raise_alerts(spark):
    rng = random.Random(1)
    counts = {
        hour: (200, sum(rng.random() < 0.4 for _ in range(200))) for hour in range(200)
    }
    warmup_hour = 0
    drop_hour = 100
    low_traffic_hour = 120
    spike_hour = 190
    counts |= {
        warmup_hour: (200, 50),
        drop_hour: (200, 10),
        low_traffic_hour: (4, 4),
        spike_hour: (200, 170),
    }
    rows = [(hour, 1, 2, *count) for hour, count in counts.items()]
    hourly_df = create_small_df(
        spark,
        rows,
        "hour bigint, from_page int, to_page int, view_count int, hit_count int",
    )
    alerts_df = (
        score_hours(hourly_df, 3.5)
        .filter("alert IS NOT NULL")
        .select(unix_seconds("hour_start") / HOUR, "alert")
    )
    assert collect_sorted_rows(alerts_df) == [
        (drop_hour, "drop"),
        (spike_hour, "spike"),
    ]


def test_churn_risk_separates_daily_and_one_time_users_without_label_leakage(
    spark, tables
):
    daily_user_actions = [
        make_action(None, day * DAY, user) for user in range(10) for day in range(25)
    ]
    one_time_user_actions = [
        make_action(None, (user - 10) * DAY, user) for user in range(10, 20)
    ]
    scores_before = collect_sorted_rows(
        user_churn_risk(
            spark,
            tables(
                user_visit_action=[
                    *daily_user_actions,
                    *one_time_user_actions,
                    make_action(user=-1),
                ]
            ),
        )
    )
    assert [row[:3] for row in scores_before[9:11]] == [
        (9, at(24 * DAY), 1),
        (10, at(0), 1),
    ]
    assert (
        max(row[3] for row in scores_before[:10])
        < 0.5
        < min(row[3] for row in scores_before[10:])
    )

    # The label window covers days 25 through 31. User 99 has no prior activity.
    holdout_actions = [
        make_action(None, day * DAY, user)
        for user, day in ((0, 25), (10, 31), (11, 32), (99, 26))
    ]
    scores_after = collect_sorted_rows(
        user_churn_risk(
            spark, tables(user_visit_action=holdout_actions + one_time_user_actions)
        )
    )
    assert [user for user, _, churned, _ in scores_after if not churned] == [0, 10]
    assert [row[3] for row in scores_after] == pytest.approx(
        [row[3] for row in scores_before]
    )
