SELECT date, ${length_ratios}
FROM (SELECT date, session_id, ${session_measures} FROM (${session_actions}) GROUP BY date, session_id)
LEFT JOIN (
    SELECT user_id, count(*) AS match_count FROM user_info WHERE age BETWEEN 20 AND 50 GROUP BY ALL
) USING (user_id)
GROUP BY date
