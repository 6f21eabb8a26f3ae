SELECT ship_to_account_number, ship_to_customer_tier,
       coalesce(monthly_sales, 0) AS avg_monthly_sales, coalesce(monthly_volume, 0) AS avg_monthly_volume,
       sales_segment AS cluster, sales_segment_in_cluster, s.cluster_volume, volume_segment_in_cluster,
       a.* EXCLUDE (ship_to_account_number)
FROM size_segments s
JOIN in_cluster_bands USING (ship_to_account_number)
LEFT JOIN activity_summary a USING (ship_to_account_number)
