SELECT keyword, count(*) AS search_count, coalesce(sum(clicks), 0)::BIGINT AS click_count,
    count(clicks) AS clicked_searches, count(clicks) / count(*) AS click_through_rate
FROM (${search_outcomes})
GROUP BY keyword
