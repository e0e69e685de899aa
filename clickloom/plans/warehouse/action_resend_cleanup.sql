SELECT date, sum(copies)::BIGINT AS raw_count, count(*) AS kept_count, sum(copies - 1)::BIGINT AS removed_count,
    count(DISTINCT nullif(session_id, '')) FILTER (copies > 1) AS affected_sessions
FROM (SELECT *, count(*) AS copies FROM user_visit_action GROUP BY ALL)
GROUP BY date
