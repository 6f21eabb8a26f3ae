SELECT ship_to_account_number, ship_to_customer_tier, monthly_sales, monthly_volume,
       max(size_class) FILTER (measure = 'sales') AS sales_segment,
       max(size_class) FILTER (measure = 'volume') AS cluster_volume
FROM clinic_run_rate JOIN classes_by_run_month USING (ship_to_account_number)
WHERE run_month = DATE '2026-09-01'
GROUP BY ALL
