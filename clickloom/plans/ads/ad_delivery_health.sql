WITH clicks AS (
    SELECT message_id, epoch_ms(date_trunc('millisecond', received_at)) - epoch_ms(click_time) AS lag,
        row_number() OVER (
            PARTITION BY click_time, province_id, city_id, user_id, ad_id ORDER BY received_at, message_id
        ) AS copy_no
    FROM (${ad_clicks})
)
SELECT date_trunc('hour', make_timestamp(epoch_us(received_at))) AS received_hour,
    count(*) AS message_count,
    count(*) - count(lag) AS malformed_count,
    count(*) FILTER (lag > 3600000) AS late_count,
    count(*) FILTER (lag < 0) AS early_count,
    count(*) FILTER (copy_no > 1) AS resent_count,
    max(lag) AS max_lag_ms
FROM ad_click_log LEFT JOIN clicks USING (message_id)
GROUP BY received_hour
