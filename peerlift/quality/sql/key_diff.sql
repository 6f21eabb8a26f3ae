SELECT clinic_id, disease_category, species,
       if(max(run_label) = 'current', 'added', 'removed') AS change_kind, count(*) AS row_count
FROM report_exports
WHERE run_label IN ('current', 'baseline')
GROUP BY ALL
HAVING count(DISTINCT run_label) = 1
