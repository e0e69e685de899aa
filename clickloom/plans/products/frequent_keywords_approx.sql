SELECT search_keyword AS keyword, count(*) AS approx_count, (sum(count(*)) OVER ())::BIGINT AS total_searches
FROM user_visit_action
WHERE search_keyword <> ''
GROUP BY search_keyword
QUALIFY approx_count >= 0.002 * total_searches
