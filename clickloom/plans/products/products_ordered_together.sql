WITH baskets AS (
    SELECT row_number() OVER () AS order_no, ${listed_ids} AS ids
    FROM (SELECT DISTINCT *, order_product_ids AS id_list FROM user_visit_action)
),
lines AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY id) AS order_count FROM (SELECT order_no, unnest(ids) AS id FROM baskets)
)
SELECT a.id AS product_a, b.id AS product_b, count(*) AS pair_count, a.order_count AS count_a, b.order_count AS count_b,
    count(*) * (SELECT count(DISTINCT order_no) FROM lines) / (a.order_count * b.order_count) AS lift
FROM lines a JOIN lines b ON a.order_no = b.order_no AND a.id < b.id
GROUP BY a.id, b.id, a.order_count, b.order_count
HAVING pair_count >= 2
