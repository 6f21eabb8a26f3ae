WITH clinics AS (
    SELECT r.*, has_sample, just_visited_flag, v.visit_score, s.sample_score,
           0::DOUBLE AS in_sample_pool_recently, 0::DOUBLE AS in_education_pool_recently,
           count(*) OVER w AS total_clinics_with_actions,
           count(*) FILTER (has_sample) OVER w AS total_clinics_with_samples
    FROM clinic_rollup r
    JOIN visit_score v USING (ship_to_account_number)
    JOIN action_eligibility USING (ship_to_account_number)
    JOIN sample_allocation s USING (ship_to_account_number)
    WINDOW w AS (PARTITION BY r.ship_to_sales_territory_description)
)
SELECT clinics.*, disease_category, species, ship_to_customer_tier, scenario_disease_category, disease_opportunity,
       final_monthly_opportunity_volume AS disease_opportunity_volume,
       COLUMNS('new_expected_12_months_(.*)') AS 'disease_expected_12m_\1',
       is_education_selected, edu_score AS education_score, action, COLUMNS('^dc_|_disease_rank$')
FROM clinics
JOIN scored_month USING (ship_to_account_number)
JOIN education_allocation USING (ship_to_account_number, disease_category, species)
JOIN assign_actions USING (ship_to_account_number, disease_category, species)
JOIN classify_opportunity USING (ship_to_account_number, disease_category, species)
JOIN opportunity_ranks USING (ship_to_account_number, disease_category, species)
