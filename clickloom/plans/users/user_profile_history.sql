SELECT user_id, username, name, age, professional, city, sex, change_id,
    make_timestamp(epoch_us(changed_at)) AS valid_from,
    lead(valid_from) OVER (PARTITION BY user_id ORDER BY changed_at, change_id) AS valid_to
FROM user_info_change
WHERE change_kind IN ('insert', 'update', 'delete')
QUALIFY change_kind <> 'delete' AND valid_to IS DISTINCT FROM valid_from
UNION ALL
SELECT DISTINCT u.*, NULL::BIGINT, NULL::TIMESTAMP, (
    SELECT make_timestamp(min(epoch_us(changed_at))) FROM user_info_change c
    WHERE c.user_id = u.user_id AND change_kind IN ('insert', 'update', 'delete')
)
FROM user_info u
