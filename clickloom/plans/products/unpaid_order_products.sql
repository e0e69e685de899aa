WITH actions AS (${user_actions}),
lines AS (
    SELECT DISTINCT user_id, ts, unnest(${listed_ids}) AS product_id
    FROM (SELECT *, order_product_ids AS id_list FROM actions)
),
payments AS (
    SELECT user_id, ts, unnest(${listed_ids}) AS product_id
    FROM (SELECT *, pay_product_ids AS id_list FROM actions)
),
waits AS (
    SELECT product_id, (
        SELECT min(date_diff('second', l.ts, p.ts)) FROM payments p
        WHERE p.user_id = l.user_id AND p.product_id = l.product_id AND p.ts BETWEEN l.ts AND l.ts + INTERVAL 1 DAY
    ) AS wait
    FROM lines l
)
SELECT product_id, count(*) AS order_count, count(wait) AS paid_count, count(*) - count(wait) AS unpaid_count,
    avg(wait) AS mean_seconds_to_pay
FROM waits
GROUP BY product_id
