SELECT ship_to_account_number, disease_category, species, tier_group, cluster, status AS scenario_disease_category,
       own AS clinic_avg_monthly_volume, expected AS new_expected_monthly_volume, extra AS opportunity_volume
FROM sizing_by_measure
WHERE measure = 'volume'
