-- One row per comparable key and compared column.
WITH texts AS (
    SELECT run_label, clinic_id, disease_category, species, action_recommendation, has_sample::VARCHAR AS has_sample,
           disease_category_education_flag::VARCHAR AS disease_category_education_flag,
           disease_category_opportunity_classification,
           (round_even(COLUMNS('^monthly_opportunity.*') * 100, 0) + 0.5)::VARCHAR AS '\0',
           opportunity_ranking_within_clinic::VARCHAR AS opportunity_ranking_within_clinic, clinic_tier, clinic_cluster
    FROM single_export_rows
), cells AS (
    FROM texts UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (COLUMNS(* EXCLUDE (run_label, clinic_id, disease_category, species))))
)
SELECT clinic_id, disease_category, species, column_name, c.value IS DISTINCT FROM b.value AS is_changed
FROM cells c JOIN cells b USING (clinic_id, disease_category, species, column_name)
WHERE c.run_label = 'current' AND b.run_label = 'baseline'
