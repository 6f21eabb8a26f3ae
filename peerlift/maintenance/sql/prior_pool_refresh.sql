SELECT ship_to_account_number, coalesce(bool_or(sampled), false)::DOUBLE AS in_sample_pool_recently,
       coalesce(bool_or(trained), false)::DOUBLE AS in_education_pool_recently
FROM (
    SELECT ship_to_account_number, in_sample_pool_recently <> 0 AS sampled, in_education_pool_recently <> 0 AS trained
    FROM prior_pool
    UNION ALL
    SELECT clinic_id, has_sample, disease_category_education_flag = 1 AS trained
    FROM report_exports
    WHERE run_label = 'current' AND (has_sample OR trained)
)
GROUP BY ALL
