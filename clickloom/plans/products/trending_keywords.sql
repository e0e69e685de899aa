WITH daily AS (
    SELECT ts::DATE AS search_date, search_keyword AS keyword, count(DISTINCT session_id) AS session_count
    FROM (${session_actions})
    WHERE search_keyword <> ''
    GROUP BY ALL
),
volumes AS (SELECT search_date, sum(session_count) AS volume FROM daily GROUP BY ALL),
baselines AS (
    SELECT d.search_date, count(*) AS days
    FROM volumes d JOIN volumes e ON d.search_date - e.search_date BETWEEN 1 AND 7
    WHERE 10 * e.volume >= (SELECT max(volume) FROM volumes w WHERE d.search_date - w.search_date BETWEEN 0 AND 7)
    GROUP BY ALL
    HAVING count(*) >= 3
),
compared AS (
    SELECT d.*, coalesce(sum(e.session_count), 0) / any_value(b.days) AS usual_count
    FROM daily d JOIN baselines b ON b.search_date = d.search_date
    LEFT JOIN daily e ON e.keyword = d.keyword AND d.search_date - e.search_date BETWEEN 1 AND 7
    GROUP BY ALL
)
SELECT *, (session_count - usual_count) / sqrt(usual_count + 1) AS surge,
    (row_number() OVER (PARTITION BY search_date ORDER BY surge DESC, keyword))::INT AS trend_rank
FROM compared
WHERE session_count > usual_count AND session_count >= 3
QUALIFY trend_rank <= 10
