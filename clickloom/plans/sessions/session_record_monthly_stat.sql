SELECT date_trunc('month', start_date)::DATE AS month, ${length_ratios}
FROM (SELECT DISTINCT *, 1 AS match_count FROM (${session_record_parse}))
WHERE age BETWEEN 20 AND 50 AND start_date IS NOT NULL AND visit_length IS NOT NULL AND step_length > 0
GROUP BY month
