WITH deciding AS (
    SELECT * FROM user_info_change
    WHERE change_kind IN ('insert', 'update', 'delete')
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT *, NULL::BIGINT AS change_id FROM user_info ANTI JOIN deciding USING (user_id)
UNION ALL
SELECT user_id, username, name, age, professional, city, sex, change_id FROM deciding WHERE change_kind <> 'delete'
