SELECT ship_to_account_number, tier_group, cluster, sales_segment_in_cluster, next_step_cluster, next_step_segment,
       rate AS monthly_sales,
       CASE WHEN next_step_segment = 'Between 25th-75th' THEN quantile_cont(rate, 0.25) OVER alike
            WHEN next_step_segment = 'Above 75th' THEN quantile_cont(rate, 0.75) OVER alike
            WHEN next_step_cluster = 'Medium' THEN small_max
            WHEN next_step_cluster = 'Large' THEN medium_max
            ELSE outlier_cut END AS target_monthly_sales,
       greatest(target_monthly_sales - rate, 0) AS monthly_sales_gap,
       NOT (sales_segment_in_cluster = 'Above 75th' AND cluster IN ('Large', 'XLarge')) AS must_exceed
FROM next_step
JOIN assortment_segments USING (ship_to_account_number)
JOIN classes_by_run_month USING (ship_to_account_number)
WHERE run_month = DATE '2026-09-01' AND measure = 'sales' AND cluster <> 'Outliers' AND rate NOTNULL
WINDOW alike AS (PARTITION BY working_label)
