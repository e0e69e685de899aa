SELECT user_id, min(day) AS first_offence_date, count(*) AS offence_count, max(clicks) AS max_daily_clicks
FROM (
    SELECT user_id, ad_id, click_time::DATE AS day, count(*) AS clicks
    FROM (${ad_click_resend_filter_stream})
    GROUP BY ALL
)
WHERE clicks >= 30
GROUP BY user_id
