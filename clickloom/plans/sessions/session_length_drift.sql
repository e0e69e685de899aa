WITH counts AS (
    SELECT date_trunc('week', start_time)::DATE AS week, measure, bucket,
        count(*) FILTER (if(measure = 'visit', visit_length, step_length) BETWEEN lowest AND highest) AS sessions
    FROM (${session_rollup}) JOIN (${length_buckets}) ON step_length > 0
    GROUP BY ALL
),
shares AS (
    SELECT *, (sessions + 0.5::DOUBLE) / sum(sessions + 0.5::DOUBLE) OVER (PARTITION BY week, measure) AS share
    FROM counts
),
changes AS (
    SELECT later.*, (later.share - earlier.share) * ln(later.share / earlier.share) AS drift
    FROM shares later
    JOIN shares earlier USING (measure, bucket)
    WHERE later.week = earlier.week + 7
)
SELECT week, measure, sum(sessions)::BIGINT AS session_count, sum(drift) AS stability_index,
    first(bucket ORDER BY drift DESC, bucket DESC) AS most_changed_bucket
FROM changes
GROUP BY week, measure
