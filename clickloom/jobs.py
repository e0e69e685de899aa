"""Job registry, keyed by name. Each job takes ``(spark, source, ...)``, runs, and returns a result DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from clickloom.models import (
    anomalies,
    churn,
    click_fraud,
    forecast,
    keywords,
    next_page,
    propensity,
    recommendations,
    segments,
)
from clickloom.plans.ads import audiences, delivery, performance
from clickloom.plans.ads import clicks as ad_clicks
from clickloom.plans.pages import depth, flow, navigation, payment
from clickloom.plans.products import (
    categories,
    clicks,
    conversion,
    orders,
    searches,
    spelling,
    trends,
)
from clickloom.plans.sessions import (
    analysis,
    archive,
    behaviour,
    concurrency,
    distribution,
    drift,
    incremental,
    rollup,
    statistics,
)
from clickloom.plans.tasks import parameters, reports, selection
from clickloom.plans.users import activity, history, identity, reach, value
from clickloom.plans.warehouse import (
    erasure,
    integrity,
    load,
    nightly,
    profiles,
    quality,
    repair,
    sync,
)
from clickloom.streaming import activity as live_activity
from clickloom.streaming import (
    ad_counts,
    ad_reports,
    attribution,
    audience,
    fraud,
    ingest,
    page_flow,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        load.warehouse_load,
        nightly.nightly_warehouse_run,
        quality.actions_typed_in_range,
        quality.action_quarantine,
        quality.action_resend_cleanup,
        integrity.dimension_integrity_audit,
        repair.action_format_repair,
        repair.action_filing_lag,
        profiles.user_changes_batch_apply,
        sync.user_changes_database_sync,
        erasure.deleted_user_erasure,
        profiles.user_info_database_query,
        rollup.session_rollup,
        rollup.session_full_info,
        rollup.session_profile_coverage,
        statistics.session_aggr_stat,
        statistics.session_length_histograms,
        statistics.session_ratios_sampled,
        statistics.daily_session_stat_backfill,
        analysis.session_random_extract,
        analysis.session_extract_detail,
        analysis.top_categories,
        analysis.top_sessions_per_category,
        analysis.session_analysis_full_run,
        incremental.session_table_incremental_merge,
        distribution.traffic_by_time_key,
        distribution.session_length_percentiles,
        distribution.session_segment_cube,
        drift.session_length_drift,
        concurrency.session_concurrency_peaks,
        behaviour.robot_sessions,
        behaviour.purchase_funnel,
        behaviour.scripted_session_pairs,
        archive.session_record_parse,
        archive.session_record_set_field,
        archive.session_record_export,
        archive.session_record_monthly_stat,
        parameters.task_params_parse,
        selection.task_sessions,
        reports.sessions_filtered_by_task,
        reports.session_aggr_stat_multi_task,
        reports.top_categories_multi_task,
        reports.task_criteria_attrition,
        reports.task_audience_overlap,
        flow.page_flow_conversion,
        flow.page_flow_conversion_multi_task,
        flow.page_flow_drop_offs,
        depth.page_flow_depth,
        navigation.page_transition_matrix,
        navigation.page_entry_exit_dwell,
        navigation.page_dwell_quantiles_approx,
        navigation.top_page_paths,
        payment.page_payment_probability,
        categories.category_daily_trend,
        categories.related_categories,
        clicks.product_click_status,
        clicks.area_top_products,
        clicks.product_click_rank,
        conversion.product_conversion_rates,
        orders.products_ordered_together,
        orders.frequent_category_sets,
        orders.category_cross_sell_rules,
        orders.unpaid_order_products,
        searches.search_keyword_click_through,
        searches.search_refinements,
        spelling.keyword_spelling_corrections,
        trends.trending_keywords,
        searches.frequent_keywords_approx,
        activity.user_activity_profile,
        activity.user_visits_by_idle_gap,
        activity.user_weekly_retention,
        activity.active_users_rolling,
        value.user_value_grades,
        identity.linked_accounts,
        identity.session_profile_as_of,
        history.user_profile_history,
        reach.category_reach_approx,
        ad_clicks.ad_click_publish,
        delivery.ad_delivery_health,
        performance.ad_campaign_performance,
        audiences.ad_audience_overlap_approx,
        ingest.ad_click_ingest_stream,
        ingest.ad_click_resend_filter_stream,
        ad_counts.ad_clicks_by_day_geo_stream,
        ad_counts.ad_clicks_tumbling_stream,
        ad_counts.ad_clicks_sliding_stream,
        ad_counts.ad_closed_hours_stream,
        ad_counts.ad_minute_trend_stream,
        ad_counts.ad_province_top_ads_stream,
        audience.ad_audience_stream,
        fraud.ad_blacklist_stream,
        fraud.ad_billable_clicks_stream,
        ad_reports.ad_reports_full_run_stream,
        attribution.ad_order_attribution_stream,
        live_activity.session_histogram_stream,
        live_activity.top_categories_stream,
        live_activity.finished_visits_stream,
        page_flow.page_flow_conversion_stream,
        propensity.session_payment_propensity,
        churn.user_churn_risk,
        recommendations.product_recommendations,
        segments.user_interest_segments,
        next_page.next_page_prediction,
        keywords.keyword_category_model,
        forecast.hourly_session_forecast,
        click_fraud.ad_click_fraud_score,
        anomalies.conversion_anomaly_alerts,
    )
}
