WITH escaped AS (
    SELECT session_id AS id, translate(coalesce(COLUMNS(*)::VARCHAR, ''), '|=', '  ') FROM (${session_full_info})
)
SELECT id AS session_id, concat(
    'sessionid=', escaped.session_id, '|searchKeywords=', search_keywords, '|clickCategoryIds=', click_category_ids,
    '|visitLength=', visit_length, '|stepLength=', step_length, '|startTime=', start_date_key,
    '|age=', age, '|professional=', professional, '|sex=', sex, '|city=', city
) AS full_info
FROM escaped
