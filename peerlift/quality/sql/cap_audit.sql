SELECT run_label, clinic_sales_rep_or_tm, count(*) AS row_count, count(DISTINCT clinic_id) AS clinics,
       count(DISTINCT clinic_id) FILTER (has_sample) AS sampled_clinics, sampled_clinics > 14 AS over_cap,
       count(*) FILTER (disease_category_education_flag = 1) AS education_rows,
       count(DISTINCT clinic_id) FILTER (disease_category_education_flag = 1) AS education_clinics,
       100 * education_clinics / clinics AS education_clinic_pct
FROM report_exports
WHERE clinic_sales_rep_or_tm NOTNULL
GROUP BY 1, 2
