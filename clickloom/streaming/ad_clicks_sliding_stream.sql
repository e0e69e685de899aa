SELECT window_start, window_start + INTERVAL 1 DAY AS window_end, ad_id, count(*) AS click_count
FROM (
    SELECT ad_id, time_bucket(INTERVAL 6 HOURS, click_time) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM (${ad_clicks})
)
GROUP BY window_start, ad_id
