SELECT click_date, province_id,
    (SELECT min(province_name) FROM city_info WHERE city_info.province_id = counts.province_id) AS province_name,
    (row_number() OVER (PARTITION BY click_date, province_id ORDER BY click_count DESC, ad_id))::INT AS ad_rank,
    ad_id, click_count
FROM (
    SELECT click_time::DATE AS click_date, province_id, ad_id, count(*) AS click_count FROM (${ad_clicks}) GROUP BY ALL
) counts
QUALIFY ad_rank <= 3
