WITH actions AS (${user_actions}),
favourites AS (
    SELECT user_id, click_category_id AS top_category_id
    FROM actions
    WHERE click_category_id <> -1
    GROUP BY user_id, click_category_id
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, click_category_id) = 1
)
SELECT user_id, min(ts) AS first_time, max(ts) AS last_time,
    count(DISTINCT ts::DATE) AS active_days,
    count(DISTINCT nullif(session_id, '')) AS session_count,
    count(*) FILTER (search_keyword <> '') AS search_count,
    count(*) FILTER (click_product_id <> -1) AS click_count,
    count(*) FILTER (order_product_ids <> '') AS order_count,
    count(*) FILTER (pay_product_ids <> '') AS pay_count,
    top_category_id
FROM actions LEFT JOIN favourites USING (user_id)
GROUP BY user_id, top_category_id
