WITH tasks AS (${usable_tasks}),
sessions AS (
    SELECT taskid, session_id, ${session_measures}
    FROM tasks JOIN (${session_actions}) ON date BETWEEN start_date AND end_date
    GROUP BY taskid, session_id
),
tested AS (
    SELECT taskid, session_id, user_id, visit_length, step_length,
        (start_age IS NULL OR end_age IS NULL OR u.age BETWEEN try_cast(start_age AS INT) AND try_cast(end_age AS INT))
            IS TRUE AS age,
        (t.sex IS NULL OR t.sex = u.sex) IS TRUE AS sex,
        [
            (pair[1] IS NULL OR pair[2] <> '-1' AND list_has_any(
                string_split(pair[2], ','), list_filter(string_split(pair[1], ','), lambda token: token <> '')
            )) IS TRUE
            FOR pair IN [
                [professionals, professional], [cities, city],
                [keywords, search_keywords], [category_ids, click_category_ids]
            ]
        ] AS lists
    FROM sessions JOIN tasks t USING (taskid) JOIN user_info u USING (user_id)
)
SELECT * EXCLUDE (lists), lists[1] AS professionals, lists[2] AS cities, lists[3] AS keywords, lists[4] AS category_ids
FROM tested
