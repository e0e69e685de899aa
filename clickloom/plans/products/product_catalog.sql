SELECT product_id, min(product_name) AS product_name,
    max(try_cast(doc ->> 'product_status' AS INT))
        FILTER (json_type(doc, '$.product_status') LIKE '%BIGINT') AS product_status
FROM (SELECT *, CASE WHEN json_valid(extend_info) THEN extend_info END AS doc FROM product_info)
GROUP BY product_id
