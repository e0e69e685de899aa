SELECT * FROM (${task_params_parse}) WHERE status = 'ok'
