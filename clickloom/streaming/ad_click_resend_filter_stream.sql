SELECT DISTINCT * EXCLUDE (message_id, received_at) FROM (${ad_clicks})
