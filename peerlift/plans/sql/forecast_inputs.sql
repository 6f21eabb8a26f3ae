WITH year_ago AS (SELECT *, (invoice_month + INTERVAL 1 YEAR)::DATE AS forecast_month FROM series_months)
SELECT ship_to_account_number, disease_category, species, forecast_month,
       coalesce(COLUMNS('.*_distribution_monthly'), 0) AS '\0',
       coalesce(sales, 0)::DOUBLE AS ly_monthly_sales, coalesce(volume, 0)::DOUBLE AS ly_monthly_volume
FROM forecast_scaffold
LEFT JOIN cluster_distributions USING (tier_group, cluster, disease_category, species, month_number)
LEFT JOIN clinic_distributions USING (ship_to_account_number, disease_category, species, month_number)
LEFT JOIN year_ago USING (ship_to_account_number, disease_category, species, forecast_month)
