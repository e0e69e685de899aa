SELECT *
FROM (
    SELECT *,
        CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
            THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END AS ts
    FROM user_visit_action
)
WHERE ts IS NOT NULL
