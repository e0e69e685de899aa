SELECT click_time::DATE AS click_date, ad_id, count(*) AS click_count,
    count(*) FILTER (click_time >= first_offence_date) AS blocked_count, click_count - blocked_count AS billable_count
FROM (${ad_click_resend_filter_stream}) LEFT JOIN (${ad_blacklist_stream}) USING (user_id)
GROUP BY click_date, ad_id
