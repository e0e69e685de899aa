WITH ranked AS (
    SELECT area, (row_number() OVER (PARTITION BY area ORDER BY count(*) DESC, click_product_id))::INT AS product_rank,
        click_product_id AS product_id, count(*) AS click_count,
        string_agg(DISTINCT city_name, ',' ORDER BY city_name) AS city_names
    FROM user_visit_action JOIN city_info USING (city_id)
    WHERE click_product_id <> -1
    GROUP BY area, click_product_id
    QUALIFY product_rank <= 3
)
SELECT * FROM ranked LEFT JOIN (${product_catalog}) USING (product_id)
