WITH audiences AS (
    SELECT taskid, list_distinct(list(user_id)) AS users
    FROM (${usable_tasks}) LEFT JOIN (${sessions_filtered_by_task}) USING (taskid)
    GROUP BY taskid
)
SELECT a.taskid AS taskid_a, b.taskid AS taskid_b,
    len(list_intersect(a.users, b.users)) AS shared_users,
    len(a.users) - shared_users AS only_a,
    len(b.users) - shared_users AS only_b,
    shared_users / nullif(shared_users + only_a + only_b, 0) AS jaccard
FROM audiences a JOIN audiences b ON a.taskid < b.taskid
