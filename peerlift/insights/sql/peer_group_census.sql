SELECT tier_group, coalesce(c.cluster, 'Unsegmented') AS cluster, count(*) AS clinics,
       count(*) FILTER (next_step_cluster <> c.cluster) AS ready_to_move, min(avg_monthly_sales) AS min_monthly_sales,
       avg(avg_monthly_sales) AS mean_monthly_sales, max(avg_monthly_sales) AS max_monthly_sales
FROM clinic_clusters c JOIN next_step USING (ship_to_account_number)
GROUP BY 1, 2
