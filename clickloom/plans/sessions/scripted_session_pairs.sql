WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY session_id) AS size
    FROM (
        SELECT DISTINCT session_id, click_product_id
        FROM user_visit_action
        WHERE session_id <> '' AND click_product_id <> -1
    )
    QUALIFY size >= 5
)
SELECT a.session_id AS session_a, b.session_id AS session_b, count(*) AS shared_products,
    count(*) / (a.size + b.size - count(*)) AS jaccard
FROM members a JOIN members b ON a.click_product_id = b.click_product_id AND a.session_id < b.session_id
GROUP BY a.session_id, b.session_id, a.size, b.size
HAVING jaccard >= 0.8
