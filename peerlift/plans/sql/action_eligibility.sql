SELECT ship_to_account_number, r.ship_to_sales_territory_description,
       (days_since_visit < 14)::INT AS just_visited_flag,
       days_since_visit / visit_freq_days AS visit_urgency,
       (days_since_visit >= MAP {30: 26, 45: 39, 60: 51}[visit_freq_days])::INT AS visit_eligible,
       (days_since_sample >= MAP {8: 204, 12: 306}[sample_freq_months])::INT AS sample_eligible,
       if(sample_eligible = 1, clinic_total_opportunity / 6, NULL) AS sample_score
FROM clinic_rollup r
JOIN action_recency USING (ship_to_account_number)
JOIN contact_policy USING (ship_to_account_number)
