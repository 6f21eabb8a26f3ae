SELECT ship_to_account_number, disease_category, species,
       CASE WHEN wins_back THEN 'win back'
            WHEN status = 'Never happened' AND peer_share < 0.2 THEN 'niche'
            WHEN is_top AND peers - own <= 1e-7 THEN 'hold'
            ELSE 'peers' END AS sizing_rule,
       own AS clinic_avg_monthly_sales, expected AS new_expected_monthly_sales, extra AS opportunity
FROM sizing_by_measure
WHERE measure = 'sales'
