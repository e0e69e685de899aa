SELECT click_time::DATE AS click_date, province_id, city_id, ad_id, count(*) AS click_count
FROM (${ad_clicks})
GROUP BY ALL
