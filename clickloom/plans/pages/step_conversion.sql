count(page_id) AS view_count,
count(*) FILTER (next_page = to_page) AS hit_count,
coalesce((20000 * hit_count + view_count) // nullif(2 * view_count, 0) / 10000, 0) AS conversion_rate
