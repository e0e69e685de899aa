WITH clicks AS (
    SELECT ad_id, count(*) AS click_count, count(DISTINCT user_id) AS user_count
    FROM (${ad_click_resend_filter_stream})
    GROUP BY ad_id
)
SELECT ad_id, click_count, user_count, count(order_time) AS order_count, count(DISTINCT user_id) AS buyer_count,
    buyer_count / user_count AS buyer_share
FROM clicks LEFT JOIN (${ad_order_attribution_stream}) USING (ad_id)
GROUP BY ad_id, click_count, user_count
