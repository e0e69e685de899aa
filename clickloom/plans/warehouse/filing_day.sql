try_strptime(regexp_replace(regexp_extract(date, '^(\d{8}|\d{4}[-/]\d\d[-/]\d\d)$'), '\D', '', 'g'), '%Y%m%d')::DATE
