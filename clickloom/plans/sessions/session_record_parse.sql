WITH records AS (
    SELECT session_id, list_filter(
        [string_split(rtrim(piece, '='), '=') FOR piece IN string_split(full_info, '|')], lambda parts: len(parts) = 2
    ) AS pieces
    FROM session_archive
),
fields AS (
    SELECT session_id,
        [p[2] FOR p IN pieces IF p[1] = 'searchKeywords'][1] AS search_keywords,
        [p[2] FOR p IN pieces IF p[1] = 'clickCategoryIds'][1] AS click_category_ids,
        [p[2] FOR p IN pieces IF p[1] = 'visitLength'][1] AS visit_length,
        [p[2] FOR p IN pieces IF p[1] = 'stepLength'][1] AS step_length,
        [p[2] FOR p IN pieces IF p[1] = 'startTime'][1] AS start_date,
        [p[2] FOR p IN pieces IF p[1] = 'age'][1] AS age,
        [p[2] FOR p IN pieces IF p[1] = 'professional'][1] AS professional,
        [p[2] FOR p IN pieces IF p[1] = 'sex'][1] AS sex,
        [p[2] FOR p IN pieces IF p[1] = 'city'][1] AS city
    FROM records
)
SELECT * REPLACE (
    nullif(regexp_extract(visit_length, '^[0-9]{1,9}$'), '')::BIGINT AS visit_length,
    nullif(regexp_extract(step_length, '^[0-9]{1,9}$'), '')::BIGINT AS step_length,
    try_strptime(regexp_extract(start_date, '^[0-9]{8}$'), '%Y%m%d')::DATE AS start_date,
    nullif(regexp_extract(age, '^[0-9]{1,9}$'), '')::INT AS age
)
FROM fields
