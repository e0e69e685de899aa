WITH quoted AS (
    SELECT taskid, regexp_replace(task_param, '([{,]\s*)([A-Za-z_]\w*)(\s*:)', '\1"\2"\3', 'g') AS text
    FROM analysis_task
),
documents AS (
    SELECT taskid, CASE WHEN json_valid(text) AND starts_with(trim(text), '{') THEN text END AS doc FROM quoted
),
members AS (
    SELECT taskid, doc,
        nullif(doc ->> 'startDate', '') AS start_date,
        nullif(doc ->> 'endDate', '') AS end_date,
        nullif(doc ->> 'startAge', '') AS start_age,
        nullif(doc ->> 'endAge', '') AS end_age,
        nullif(doc ->> 'professionals', '') AS professionals,
        nullif(doc ->> 'cities', '') AS cities,
        nullif(doc ->> 'sex', '') AS sex,
        nullif(doc ->> 'keywords', '') AS keywords,
        nullif(doc ->> 'categoryIds', '') AS category_ids,
        nullif(doc ->> 'targetPageFlow', '') AS target_page_flow
    FROM documents
)
SELECT taskid,
    CASE WHEN doc IS NULL THEN 'bad_json'
        WHEN (regexp_full_match(start_date, '\d{4}-\d\d-\d\d') AND regexp_full_match(end_date, '\d{4}-\d\d-\d\d'))
            IS NOT TRUE THEN 'bad_dates'
        WHEN NOT regexp_full_match(start_age, '\d{1,9}') OR NOT regexp_full_match(end_age, '\d{1,9}') THEN 'bad_age'
        ELSE 'ok' END AS status,
    * EXCLUDE (taskid, doc)
FROM members
