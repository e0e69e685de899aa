WITH actions AS (SELECT ts::DATE AS grouping_key, * FROM (${timed_actions})),
days AS (SELECT category_id, grouping_key AS action_date, click_count, order_count, pay_count FROM (${category_counts}))
SELECT d.*,
    sum(e.click_count) FILTER (e.action_date > d.action_date - 7)::BIGINT AS clicks_7d,
    d.click_count - coalesce(max(e.click_count) FILTER (e.action_date = d.action_date - 7), 0) AS weekly_change
FROM days d JOIN days e ON e.category_id = d.category_id AND e.action_date BETWEEN d.action_date - 7 AND d.action_date
GROUP BY d.category_id, d.action_date, d.click_count, d.order_count, d.pay_count
