WITH yearly AS (
    SELECT *, 12 * (opportunity + clinic_avg_monthly_sales) AS expected, 12 * opportunity AS extra
    FROM clinic_opportunity
)
SELECT ship_to_account_number, disease_category, species,
       if(abs(expected) >= 1e-6, expected, 0) AS new_expected_12_months_sales,
       if(abs(extra) >= 1e-6, extra, 0) AS new_expected_12_months_opportunity,
       coalesce(clinic_avg_monthly_sales, 0) AS clinic_avg_monthly_sales,
       0::DOUBLE AS new_expected_12_months_volume,
       0::DOUBLE AS new_expected_12_months_opportunity_volume,
       coalesce(clinic_avg_monthly_volume, 0) AS clinic_avg_monthly_volume
FROM (SELECT DISTINCT ship_to_account_number, disease_category, species FROM sales_spine)
LEFT JOIN yearly USING (ship_to_account_number, disease_category, species)
