WITH criteria AS (
    SELECT taskid,
        unnest(['age', 'professionals', 'cities', 'sex', 'keywords', 'category_ids']) AS criterion,
        unnest([start_age || end_age, professionals, cities, sex, keywords, category_ids]) IS NOT NULL AS is_active,
        unnest(range(1, 7)) AS place
    FROM (${usable_tasks})
),
candidates AS (
    SELECT taskid, [age, professionals, cities, sex, keywords, category_ids] AS passes FROM (${task_candidates})
)
SELECT taskid, criterion, is_active,
    count(passes) AS candidate_count,
    count(*) FILTER (passes[place]) AS pass_count,
    count(*) FILTER (NOT passes[place] AND list_sum(passes::INT[]) = 5) AS sole_fail_count
FROM criteria LEFT JOIN candidates USING (taskid)
GROUP BY taskid, criterion, is_active
