WITH actions AS (${session_actions}),
started AS (SELECT session_id, min(ts) AS began FROM actions GROUP BY ALL),
searches AS (SELECT session_id, min(ts) AS search FROM actions WHERE search_keyword <> '' GROUP BY ALL),
clicks AS (
    SELECT session_id, min(ts) AS click FROM actions JOIN searches USING (session_id)
    WHERE click_product_id <> -1 AND ts >= search GROUP BY ALL
),
purchases AS (
    SELECT session_id, min(ts) AS purchase FROM actions JOIN clicks USING (session_id)
    WHERE order_product_ids <> '' AND ts >= click GROUP BY ALL
),
payments AS (
    SELECT session_id, min(ts) AS payment FROM actions JOIN purchases USING (session_id)
    WHERE pay_product_ids <> '' AND ts >= purchase GROUP BY ALL
)
SELECT began::DATE AS start_date, count(*) AS session_count,
    count(search) AS searched, count(click) AS clicked, count(purchase) AS ordered, count(payment) AS paid
FROM started
LEFT JOIN searches USING (session_id)
LEFT JOIN clicks USING (session_id)
LEFT JOIN purchases USING (session_id)
LEFT JOIN payments USING (session_id)
GROUP BY start_date
