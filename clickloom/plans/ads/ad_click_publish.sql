SELECT 'AdRealTimeLog' AS topic, NULL::VARCHAR AS message_key,
    concat_ws(' ', epoch_ms(click_time), province_id, city_id, user_id, ad_id) AS message, count(*) AS copies
FROM (${ad_clicks})
GROUP BY message
