WITH clicks AS (${ad_clicks})
SELECT date_trunc('hour', received_at) AS window_start, window_start + INTERVAL 1 HOUR AS window_end, ad_id,
    count(*) AS click_count
FROM clicks
WHERE window_end + INTERVAL 10 MINUTES <= (SELECT max(received_at) FROM clicks)
GROUP BY window_start, ad_id
