SELECT user_id, last_time::DATE AS last_date, active_days, pay_count,
    (5 * (rank() OVER (ORDER BY last_date) - 1) // count(*) OVER () + 1)::INT AS recency_grade,
    (5 * (rank() OVER (ORDER BY active_days) - 1) // count(*) OVER () + 1)::INT AS frequency_grade,
    (5 * (rank() OVER (ORDER BY pay_count) - 1) // count(*) OVER () + 1)::INT AS payment_grade
FROM (${user_activity_profile})
