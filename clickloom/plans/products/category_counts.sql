SELECT grouping_key, category_id,
    count(*) FILTER (kind = 'click') AS click_count,
    count(*) FILTER (kind = 'order') AS order_count,
    count(*) FILTER (kind = 'pay') AS pay_count
FROM (
    SELECT grouping_key, 'click' AS kind, click_category_id AS category_id FROM actions WHERE click_category_id <> -1
    UNION ALL
    SELECT grouping_key, kind, unnest(${listed_ids})
    FROM (
        SELECT grouping_key, unnest(['order', 'pay']) AS kind, unnest([order_category_ids, pay_category_ids]) AS id_list
        FROM actions
    )
)
GROUP BY grouping_key, category_id
