coalesce(min(nullif(user_id, -1)), -1) AS user_id,
min(ts) AS start_time,
max(ts) AS end_time,
strftime(min(ts), '%Y%m%d') AS start_date_key,
date_diff('second', min(ts), max(ts)) AS visit_length,
count(*) AS step_length,
coalesce(array_to_string(list_sort(list_distinct(list(nullif(search_keyword, '')))), ','), '') AS search_keywords,
coalesce(array_to_string(list_sort(list_distinct(list(nullif(click_category_id, -1)))), ','), '') AS click_category_ids
