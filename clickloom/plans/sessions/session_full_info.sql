SELECT session_id, user_id, search_keywords, click_category_ids, visit_length, step_length, start_date_key,
    age, professional, sex, city
FROM (${session_rollup}) JOIN user_info USING (user_id)
