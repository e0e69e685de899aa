SELECT ad_id, strftime(clock_minute, '%Y%m%d%H%M') AS minute_key, click_count,
    (sum(click_count) OVER (
        PARTITION BY ad_id ORDER BY clock_minute RANGE BETWEEN INTERVAL 59 MINUTES PRECEDING AND CURRENT ROW
    ))::BIGINT AS clicks_last_hour
FROM (
    SELECT ad_id, date_trunc('minute', click_time) AS clock_minute, count(*) AS click_count
    FROM (${ad_clicks})
    GROUP BY ALL
)
