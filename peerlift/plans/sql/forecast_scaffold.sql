WITH latest AS (
    SELECT DISTINCT ON (ship_to_account_number, disease_category, species) * FROM series_months ORDER BY age
)
SELECT ship_to_account_number, disease_category, species,
       (as_of + to_months(ahead::INT))::DATE AS forecast_month, month(forecast_month)::INT AS month_number,
       tier AS ship_to_customer_tier, clinic_status AS scenario_clinic, status AS scenario_disease_category,
       tier_group, cluster, cluster_volume, COLUMNS('_segment_in_cluster$')
FROM (SELECT *, unnest(range(1, 13)) AS ahead FROM latest)
LEFT JOIN next_step USING (ship_to_account_number)
