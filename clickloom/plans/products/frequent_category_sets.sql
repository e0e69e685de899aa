WITH RECURSIVE lines AS MATERIALIZED (
    SELECT order_no, unnest(${listed_ids}) AS id
    FROM (
        SELECT row_number() OVER () AS order_no, order_category_ids AS id_list
        FROM (SELECT DISTINCT * FROM user_visit_action)
    )
),
all_orders AS (SELECT count(DISTINCT order_no) AS n FROM lines),
holdings (order_no, ids) AS (
    SELECT DISTINCT order_no, []::BIGINT[] FROM lines
    UNION ALL
    SELECT order_no, list_append(ids, id)
    FROM holdings JOIN lines USING (order_no)
    WHERE len(ids) < 4 AND id > coalesce(ids[-1], -1)
    QUALIFY count(*) OVER (PARTITION BY ids, id) >= greatest(5, 0.002 * (SELECT n FROM all_orders))
)
SELECT array_to_string(ids, ',') AS category_ids, len(ids)::INT AS set_size, count(*) AS order_count,
    count(*) / (SELECT n FROM all_orders) AS support
FROM holdings
WHERE len(ids) > 0
GROUP BY ids
