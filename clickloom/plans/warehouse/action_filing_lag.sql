SELECT filed_on, count(*) AS action_count,
    count(*) FILTER (ts::DATE < filed_on) AS late_count,
    count(*) FILTER (ts::DATE > filed_on) AS early_count,
    greatest(date_diff('second', min(ts), filed_on::TIMESTAMP), 0) AS max_delay_seconds
FROM (SELECT ts, ${filing_day} AS filed_on FROM (${timed_actions}))
WHERE filed_on IS NOT NULL
GROUP BY filed_on
