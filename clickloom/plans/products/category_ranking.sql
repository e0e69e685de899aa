SELECT grouping_key,
    (row_number() OVER (
        PARTITION BY grouping_key ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id
    ))::INT AS category_rank,
    * EXCLUDE (grouping_key)
FROM (${category_counts})
QUALIFY category_rank <= 10
