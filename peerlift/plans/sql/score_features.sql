WITH changes AS (
    SELECT *, if(ly_monthly_sales > 0, ly_monthly_sales, NULL) AS ly,
           100 * (new_expected_12_months_sales / 12 - ly) / ly AS growth,
           100 * (clinic_avg_monthly_sales - ly) / ly AS trend
    FROM scored_month
)
SELECT ship_to_account_number, disease_category, species, ship_to_sales_territory_description, tier_group,
       final_monthly_opportunity AS opp_next_month, new_expected_12_months_sales / 2 AS expected_6m,
       if(abs(growth) >= 1e-6, growth, 0) AS growth_pct, if(abs(trend) >= 1e-6, trend, 0) AS trend_pct,
       if(lower(scenario_disease_category) = 'new', 100, 0)::DOUBLE AS pct_new_prod
FROM changes
