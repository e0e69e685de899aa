WITH days AS (
    SELECT start_time::DATE AS start_date, count(*) AS n,
        list(visit_length ORDER BY visit_length) AS visits, list(step_length ORDER BY step_length) AS steps
    FROM (${session_rollup})
    GROUP BY start_date
)
SELECT start_date, n AS session_count,
    visits[(50 * n + 99) // 100] AS visit_p50,
    visits[(90 * n + 99) // 100] AS visit_p90,
    visits[(99 * n + 99) // 100] AS visit_p99,
    steps[(50 * n + 99) // 100] AS step_p50,
    steps[(90 * n + 99) // 100] AS step_p90,
    steps[(99 * n + 99) // 100] AS step_p99
FROM days
