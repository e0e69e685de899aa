WITH actions AS (
    SELECT *, (ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) <= INTERVAL 1800 SECONDS) IS NOT TRUE AS opens
    FROM (${user_actions})
),
visits AS (
    SELECT user_id, min(ts) AS start_time, max(ts) AS end_time, count(*) AS step_length,
        count(*) FILTER (order_product_ids <> '') AS order_count, count(*) FILTER (pay_product_ids <> '') AS pay_count
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY ts) AS visit_no FROM actions)
    GROUP BY user_id, visit_no
)
FROM visits
WHERE end_time + INTERVAL 1800 SECONDS + INTERVAL 4 DAYS <= (
    SELECT max(end_time) FROM visits WHERE epoch(end_time) <= epoch(now())
    GROUP BY user_id ORDER BY 1 DESC LIMIT 1 OFFSET 2
)
