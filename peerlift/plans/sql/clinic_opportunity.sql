SELECT n.* EXCLUDE (next_step_tier_group, next_step_tier_group_volume),
       m.* EXCLUDE (ship_to_account_number),
       top_category, top_species,
       p.* EXCLUDE (tier_group, cluster, disease_category, species),
       status AS scenario_disease_category, lost_monthly_sales, lost_monthly_volume,
       y.* EXCLUDE (ship_to_account_number, disease_category, species),
       gap AS sales_gap, reachable AS new_total_sales, best_share AS max_share,
       expected AS new_expected_monthly_sales, extra AS opportunity,
       NULL::DOUBLE AS growth_pct, NULL::DOUBLE AS growth_pct_volume, NULL::DOUBLE AS opportunity_volume
FROM sizing_by_measure
LEFT JOIN peer_benchmark p USING (tier_group, cluster, disease_category, species)
JOIN next_step n USING (ship_to_account_number)
JOIN top_item USING (ship_to_account_number)
JOIN series_mix m USING (ship_to_account_number, disease_category, species)
JOIN yoy_trend y USING (ship_to_account_number, disease_category, species)
LEFT JOIN pre_loss_baseline USING (ship_to_account_number, disease_category, species)
WHERE measure = 'sales'
