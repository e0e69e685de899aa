SELECT * FROM (${timed_actions}) WHERE session_id <> ''
