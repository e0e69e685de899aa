WITH mentions AS (
    SELECT dimension, entity_id, count(*) AS actions
    FROM (
        SELECT unnest(['user', 'product', 'city']) AS dimension,
            unnest([user_id, click_product_id, city_id]) AS entity_id
        FROM user_visit_action
    )
    GROUP BY ALL
),
listings AS (
    SELECT 'user' AS dimension, user_id AS entity_id, count(*) AS listed, count(DISTINCT u) AS variants
    FROM user_info u GROUP BY user_id
    UNION ALL
    SELECT 'product', product_id, count(*), count(DISTINCT p) FROM product_info p GROUP BY product_id
    UNION ALL
    SELECT 'city', city_id, count(*), count(DISTINCT c) FROM city_info c GROUP BY city_id
)
SELECT dimension, entity_id,
    CASE WHEN listed IS NULL THEN 'missing' WHEN variants = 1 THEN 'repeated' ELSE 'conflicting' END AS problem,
    coalesce(listed, 0) AS dimension_rows, coalesce(actions, 0) AS action_count
FROM mentions FULL JOIN listings USING (dimension, entity_id)
WHERE entity_id <> -1 AND listed IS DISTINCT FROM 1
