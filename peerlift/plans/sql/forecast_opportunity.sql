WITH spread AS (
    SELECT *, scenario_disease_category IN ('Lost', 'Long term lost') AS is_lost,
           if(scenario_disease_category = 'Never happened', cluster_sales_distribution_monthly,
              (cluster_sales_distribution_monthly + clinic_sales_distribution_monthly) / 2) AS share,
           if(is_lost, new_expected_12_months_sales / 12 - ly_monthly_sales,
              new_expected_12_months_opportunity * share) AS dollars
    FROM forecast_scaffold NATURAL JOIN annual_targets NATURAL JOIN forecast_inputs
)
SELECT * EXCLUDE (is_lost, share, dollars),
       if(dollars >= 1e-6, dollars, 0) AS final_monthly_opportunity,
       if(is_lost AND ly_monthly_volume <= -1e-6, -ly_monthly_volume, 0) AS final_monthly_opportunity_volume
FROM spread
