SELECT * FROM (${ad_clicks})
