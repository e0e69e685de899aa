SELECT click_product_id AS product_id, c.product_id IS NOT NULL AS in_catalog, product_name, product_status,
    count(*) AS click_count
FROM user_visit_action LEFT JOIN (${product_catalog}) c ON c.product_id = click_product_id
WHERE click_product_id <> -1
GROUP BY ALL
