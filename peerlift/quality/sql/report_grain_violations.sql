SELECT run_label, clinic_id, count(*) AS row_count, count(DISTINCT (disease_category, species)) AS item_count,
       list_sort(list(coalesce(opportunity_ranking_within_clinic, 0))) = range(1, count(*) + 1) AS ranks_complete
FROM report_exports
GROUP BY run_label, clinic_id
HAVING NOT (row_count = 26 AND item_count = 26 AND ranks_complete)
