SELECT session_id, ${session_measures} FROM (${session_actions}) GROUP BY session_id
