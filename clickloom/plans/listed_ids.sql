list_sort(list_distinct([
    try_cast(token AS BIGINT)
    FOR token IN string_split(coalesce(id_list, ''), ',') IF regexp_full_match(token, '[0-9]{1,18}')
]))
