SELECT ad_id, ${age_band} AS age_band, coalesce(area, 'unknown') AS area,
    count(*) AS click_count, count(DISTINCT user_id) AS user_count
FROM (${ad_clicks})
LEFT JOIN (SELECT user_id, max(age) AS age FROM user_info GROUP BY user_id) USING (user_id)
LEFT JOIN city_info USING (city_id)
GROUP BY ALL
