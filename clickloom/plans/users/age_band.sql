CASE WHEN age < 20 THEN 'under_20' WHEN age <= 50 THEN '20_to_50' WHEN age > 50 THEN 'over_50' ELSE 'unknown' END
