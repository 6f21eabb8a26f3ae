SELECT column_name, count(is_changed) AS compared_rows, count(*) FILTER (is_changed) AS changed_rows,
       100 * avg(is_changed::INT) AS changed_pct
FROM unnest(['action_recommendation', 'has_sample', 'disease_category_education_flag',
             'disease_category_opportunity_classification', 'monthly_opportunity', 'monthly_opportunity_volume',
             'opportunity_ranking_within_clinic', 'clinic_tier', 'clinic_cluster']) wanted(column_name)
LEFT JOIN compared_values USING (column_name)
GROUP BY ALL
