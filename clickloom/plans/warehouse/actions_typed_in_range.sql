SELECT date, nullif(user_id, -1) AS user_id, nullif(session_id, '') AS session_id, page_id, ts AS action_ts,
    nullif(search_keyword, '') AS search_keyword,
    nullif(click_category_id, -1) AS click_category_id, nullif(click_product_id, -1) AS click_product_id,
    lists[1] AS order_category_ids, lists[2] AS order_product_ids,
    lists[3] AS pay_category_ids, lists[4] AS pay_product_ids,
    city_id
FROM (
    SELECT *,
        [${listed_ids} FOR id_list IN [order_category_ids, order_product_ids, pay_category_ids, pay_product_ids]]
            AS lists
    FROM user_visit_action
)
LEFT JOIN (SELECT DISTINCT action_time, ts FROM (${timed_actions})) USING (action_time)
WHERE date BETWEEN '2017-10-20' AND '2019-10-31'
