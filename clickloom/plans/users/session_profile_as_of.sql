WITH changed AS (
    SELECT session_id, s.user_id, start_time, change_id, change_kind, age, city
    FROM (${session_rollup}) s
    LEFT JOIN user_info_change c
        ON c.user_id = s.user_id AND epoch_us(changed_at) <= epoch_us(start_time)
        AND change_kind IN ('insert', 'update', 'delete')
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY changed_at DESC, change_id DESC) = 1
),
base AS (
    SELECT * FROM user_info
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY age DESC NULLS LAST, city DESC NULLS LAST) = 1
)
SELECT session_id, changed.user_id, start_time,
    CASE WHEN change_kind = 'delete' THEN 'deleted' WHEN change_id IS NOT NULL THEN 'change'
        WHEN base.user_id IS NOT NULL THEN 'base' ELSE 'none' END AS profile_source,
    change_id,
    CASE profile_source WHEN 'change' THEN changed.age WHEN 'base' THEN base.age END AS age,
    CASE profile_source WHEN 'change' THEN changed.city WHEN 'base' THEN base.city END AS city
FROM changed LEFT JOIN base ON base.user_id = changed.user_id
