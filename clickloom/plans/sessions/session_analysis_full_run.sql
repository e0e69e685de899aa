SELECT 'session_aggr_stat' AS table_name, 'default' AS taskid, count(*) AS row_count,
    max(session_count) AS session_count, NULL::BIGINT AS click_count
FROM (${session_aggr_stat})
UNION ALL
SELECT 'session_random_extract', 'default', count(*), count(DISTINCT session_id), NULL FROM (${session_random_extract})
UNION ALL
SELECT 'session_detail', 'default', count(*), count(DISTINCT session_id), NULL FROM (${session_extract_detail})
UNION ALL
SELECT 'top_categories', 'default', count(*), NULL, coalesce(sum(click_count), 0)::BIGINT FROM (${top_categories})
UNION ALL
SELECT 'top_sessions_per_category', 'default', count(*), count(DISTINCT session_id),
    coalesce(sum(click_count), 0)::BIGINT
FROM (${top_sessions_per_category})
