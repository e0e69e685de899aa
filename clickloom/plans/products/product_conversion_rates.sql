WITH actions AS (${user_actions}),
clicks AS (
    SELECT user_id, click_product_id AS product_id, min(ts) AS first_click
    FROM actions WHERE click_product_id <> -1 GROUP BY ALL
),
purchases AS (
    SELECT user_id AS buyer, ts, kind, unnest(${listed_ids}) AS bought
    FROM (
        SELECT *, unnest(['order', 'pay']) AS kind, unnest([order_product_ids, pay_product_ids]) AS id_list FROM actions
    )
),
products AS (
    SELECT product_id, count(DISTINCT user_id) AS n,
        count(DISTINCT buyer) FILTER (kind = 'order') AS ordering_users,
        count(DISTINCT buyer) FILTER (kind = 'pay') AS paying_users,
        ordering_users / n AS p, 1.96::DOUBLE AS z
    FROM clicks LEFT JOIN purchases ON buyer = user_id AND bought = product_id AND ts >= first_click
    GROUP BY product_id
)
SELECT product_id, n AS clicking_users, ordering_users, paying_users, p AS order_rate,
    if(p = 0, 0, (p + z * z / (2 * n) - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n))
        AS order_rate_lower_bound
FROM products
