SELECT * FROM (${timed_actions}) WHERE user_id <> -1
