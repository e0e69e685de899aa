WITH deleted AS (
    SELECT user_id FROM user_info_change
    WHERE change_kind IN ('insert', 'update', 'delete') AND user_id <> -1
    GROUP BY user_id
    HAVING last(change_kind ORDER BY changed_at, change_id) = 'delete'
),
own AS (FROM user_visit_action SEMI JOIN deleted USING (user_id)),
erased AS (
    SELECT date, user_id, search_keyword FROM own
    UNION ALL
    SELECT date, NULL, search_keyword FROM user_visit_action SEMI JOIN own USING (session_id)
    WHERE session_id <> '' AND coalesce(user_id, -1) = -1 AND search_keyword <> ''
)
SELECT date, count(DISTINCT user_id) AS user_count, count(user_id) AS action_count,
    count(*) FILTER (search_keyword <> '') AS search_count
FROM erased
GROUP BY date
