SELECT measure, bucket, count(session_id) AS session_count
FROM (${length_buckets})
LEFT JOIN (${session_rollup}) ON if(measure = 'visit', visit_length, step_length) BETWEEN lowest AND highest
GROUP BY measure, bucket
