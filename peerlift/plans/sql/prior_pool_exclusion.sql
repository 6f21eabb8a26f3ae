WITH flagged AS (
    SELECT *,
           ship_to_account_number IN (SELECT p.ship_to_account_number FROM prior_pool p
               WHERE in_sample_pool_recently <> 0)
               AS sampled,
           ship_to_account_number IN (SELECT p.ship_to_account_number FROM prior_pool p
               WHERE in_education_pool_recently <> 0)
               AS trained
    FROM action_eligibility NATURAL JOIN clinic_rollup
)
SELECT ship_to_account_number, ship_to_sales_territory_description,
       sampled::DOUBLE AS in_sample_pool_recently, trained::DOUBLE AS in_education_pool_recently,
       remains::INT AS sample_eligible, if(remains, sample_score, NULL) AS sample_score,
       if(remains, row_number() OVER w, NULL) AS sample_rank, coalesce(sample_rank <= 14, false) AS has_sample
FROM (SELECT *, sample_eligible = 1 AND NOT sampled AS remains FROM flagged)
WINDOW w AS (PARTITION BY ship_to_sales_territory_description, remains
             ORDER BY round(clinic_total_opportunity, 6) DESC, ship_to_account_number)
