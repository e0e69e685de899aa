WITH actions AS (SELECT ts::DATE AS grouping_key, * FROM (${timed_actions}))
SELECT grouping_key AS action_date, * EXCLUDE (grouping_key) FROM (${category_ranking})
