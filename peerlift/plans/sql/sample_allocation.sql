SELECT ship_to_account_number, ship_to_sales_territory_description, sample_score,
       if(sample_eligible = 1, row_number() OVER w, NULL) AS sample_rank,
       coalesce(sample_rank <= 14, false) AS has_sample
FROM action_eligibility NATURAL JOIN clinic_rollup
WINDOW w AS (PARTITION BY ship_to_sales_territory_description, sample_eligible
             ORDER BY round(clinic_total_opportunity, 6) DESC, ship_to_account_number)
