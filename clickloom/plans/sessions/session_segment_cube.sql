WITH segmented AS (
    SELECT user_id, visit_length, step_length,
        ${age_band} AS band, coalesce(sex, '') AS gender, coalesce(city, '') AS home
    FROM (${session_full_info})
)
SELECT grouping(band, gender, home)::INT AS total_mask,
    coalesce(band, '*') AS age_band, coalesce(gender, '*') AS sex, coalesce(home, '*') AS city,
    count(*) AS session_count, count(DISTINCT user_id) AS user_count,
    avg(visit_length) AS mean_visit_length, avg(step_length) AS mean_step_length
FROM segmented
GROUP BY CUBE (band, gender, home)
HAVING count(*) > 0
