SELECT session_id, user_id, start_time, end_time, visit_length, step_length, match_count FROM (${default_task_sessions})
