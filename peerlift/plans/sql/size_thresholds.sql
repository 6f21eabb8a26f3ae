SELECT k.pool, k.measure, max(outlier_cut) AS outlier_cut,
       max(small_max) AS small_max, max(medium_max) AS medium_max, max(large_max) AS large_max
FROM (VALUES ('AB', 'sales'), ('AB', 'volume'), ('C', 'sales'), ('C', 'volume')) k(pool, measure)
LEFT JOIN classes_by_run_month c ON c.pool = k.pool AND c.measure = k.measure AND run_month = DATE '2026-09-01'
GROUP BY ALL
