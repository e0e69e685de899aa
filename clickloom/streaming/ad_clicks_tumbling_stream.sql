SELECT click_time::DATE::TIMESTAMP AS window_start, window_start + INTERVAL 1 DAY AS window_end, ad_id,
    count(*) AS click_count
FROM (${ad_clicks})
WHERE received_at <= window_end + INTERVAL 1 HOUR
GROUP BY window_start, ad_id
