SELECT taskid, session_id, user_id, visit_length, step_length, count(*) AS match_count
FROM (${task_candidates})
WHERE age AND sex AND professionals AND cities AND keywords AND category_ids
GROUP BY ALL
