SELECT run_label, count(*) AS row_count, max(scheduled_month) AS scheduled_month,
       count(DISTINCT clinic_id) AS clinics, count(DISTINCT clinic_sales_rep_or_tm) AS territories,
       min(clinic_rows) AS min_rows_per_clinic, max(clinic_rows) AS max_rows_per_clinic
FROM (SELECT *, count(*) OVER (PARTITION BY run_label, clinic_id) AS clinic_rows FROM report_exports)
GROUP BY ALL
