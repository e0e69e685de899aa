SELECT o.user_id, order_time, ad_id, click_time
FROM (SELECT DISTINCT user_id, ts AS order_time FROM (${user_actions}) WHERE order_product_ids <> '') o
LEFT JOIN (${ad_clicks}) c ON c.user_id = o.user_id AND click_time BETWEEN order_time - INTERVAL 24 HOURS AND order_time
QUALIFY row_number() OVER (PARTITION BY o.user_id, order_time ORDER BY click_time DESC, ad_id) = 1
