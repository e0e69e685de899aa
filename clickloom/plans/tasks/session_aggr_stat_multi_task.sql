SELECT taskid, ${length_ratios}
FROM (${usable_tasks}) LEFT JOIN (${sessions_filtered_by_task}) USING (taskid)
GROUP BY taskid
