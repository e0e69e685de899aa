WITH repairs AS (
    SELECT count(*) AS row_count,
        count(*) FILTER (strftime(${filing_day}, '%Y-%m-%d') <> date) AS date,
        count(*) FILTER (action_time <> strftime(try_strptime(
            replace(regexp_extract(action_time, '^(\d{4}-\d\d-\d\d[ T]\d\d?:\d\d:\d\d)(\.\d+)?$', 1), 'T', ' '),
            '%Y-%m-%d %H:%M:%S'
        ), '%Y-%m-%d %H:%M:%S')) AS action_time,
        count(nullif(
            regexp_matches(COLUMNS('.*_ids'), '^[ ,]|[ ,]$|[ ,],|, ') AND regexp_matches(COLUMNS('.*_ids'), '[^ ,]'),
            false
        ))
    FROM user_visit_action
)
SELECT column_name, row_count, repaired_count
FROM repairs UNPIVOT (repaired_count FOR column_name IN (COLUMNS(* EXCLUDE (row_count))))
