coalesce(sum(match_count), 0)::BIGINT AS session_count,
coalesce((200 * sum(match_count) FILTER (visit_length BETWEEN 1 AND 3) // session_count + 1) // 2 / 100, 0)
    AS visit_length_1s_3s_ratio,
coalesce((200 * sum(match_count) FILTER (visit_length BETWEEN 4 AND 6) // session_count + 1) // 2 / 100, 0)
    AS visit_length_4s_6s_ratio,
coalesce((200 * sum(match_count) FILTER (visit_length BETWEEN 7 AND 9) // session_count + 1) // 2 / 100, 0)
    AS visit_length_7s_9s_ratio,
coalesce((200 * sum(match_count) FILTER (visit_length BETWEEN 10 AND 30) // session_count + 1) // 2 / 100, 0)
    AS visit_length_10s_30s_ratio,
coalesce((200 * sum(match_count) FILTER (visit_length BETWEEN 31 AND 60) // session_count + 1) // 2 / 100, 0)
    AS visit_length_30s_60s_ratio,
coalesce((200 * sum(match_count) FILTER (visit_length BETWEEN 61 AND 180) // session_count + 1) // 2 / 100, 0)
    AS visit_length_1m_3m_ratio,
coalesce((200 * sum(match_count) FILTER (visit_length BETWEEN 181 AND 600) // session_count + 1) // 2 / 100, 0)
    AS visit_length_3m_10m_ratio,
coalesce((200 * sum(match_count) FILTER (visit_length BETWEEN 601 AND 1800) // session_count + 1) // 2 / 100, 0)
    AS visit_length_10m_30m_ratio,
coalesce((200 * sum(match_count) FILTER (visit_length >= 1801) // session_count + 1) // 2 / 100, 0)
    AS visit_length_30m_ratio,
coalesce((200 * sum(match_count) FILTER (step_length BETWEEN 1 AND 3) // session_count + 1) // 2 / 100, 0)
    AS step_length_1_3_ratio,
coalesce((200 * sum(match_count) FILTER (step_length BETWEEN 4 AND 6) // session_count + 1) // 2 / 100, 0)
    AS step_length_4_6_ratio,
coalesce((200 * sum(match_count) FILTER (step_length BETWEEN 7 AND 9) // session_count + 1) // 2 / 100, 0)
    AS step_length_7_9_ratio,
coalesce((200 * sum(match_count) FILTER (step_length BETWEEN 10 AND 30) // session_count + 1) // 2 / 100, 0)
    AS step_length_10_30_ratio,
coalesce((200 * sum(match_count) FILTER (step_length BETWEEN 31 AND 60) // session_count + 1) // 2 / 100, 0)
    AS step_length_30_60_ratio,
coalesce((200 * sum(match_count) FILTER (step_length >= 61) // session_count + 1) // 2 / 100, 0)
    AS step_length_60_ratio
