WITH chosen AS (
    SELECT clinic_id AS ship_to_account_number, max(scheduled_month) FILTER (has_sample) AS sampled,
           max(scheduled_month) FILTER (disease_category_education_flag = 1) AS trained
    FROM report_exports WHERE run_label = 'current' GROUP BY 1
), resting AS (
    SELECT ship_to_account_number,
           in_sample_pool_recently = 1
               AND coalesce(DATE '2026-09-02' - greatest(a.last_sample, sampled), 365) < if(tier_group IN ('A', 'B'), 204, 306)
               AS from_sample,
           in_education_pool_recently = 1
               AND coalesce(DATE '2026-09-02' - greatest(a.last_education, trained), 365) < 360 AS from_education
    FROM prior_pool_refresh
    LEFT JOIN chosen USING (ship_to_account_number)
    LEFT JOIN action_summary a USING (ship_to_account_number)
    LEFT JOIN next_step USING (ship_to_account_number)
)
SELECT ship_to_account_number, from_sample::DOUBLE AS in_sample_pool_recently,
       from_education::DOUBLE AS in_education_pool_recently
FROM resting WHERE from_sample OR from_education
