SELECT session_id,
    array_to_string([
        if(split_part(piece, '=', 1) IN ('professional', 'city'), split_part(piece, '=', 1) || '=hidden', piece)
        FOR piece IN pieces
    ], '|') AS full_info,
    coalesce(len([piece FOR piece IN pieces IF split_part(piece, '=', 1) IN ('professional', 'city')]), 0)::INT
        AS fields_set
FROM (SELECT session_id, string_split(full_info, '|') AS pieces FROM session_archive)
