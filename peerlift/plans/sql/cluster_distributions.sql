SELECT tier_group, cluster, disease_category, species, month(invoice_month)::INT AS month_number,
       sum(sales)::DOUBLE / nullif(sum(sum(sales)) OVER w, 0)::DOUBLE AS cluster_sales_distribution_monthly,
       sum(volume)::DOUBLE / nullif(sum(sum(volume)) OVER w, 0)::DOUBLE AS cluster_volume_distribution_monthly
FROM aged_spine JOIN next_step USING (ship_to_account_number)
WHERE status IN ('Active', 'New', 'Recover') AND cluster NOTNULL
GROUP BY 1, 2, 3, 4, 5
WINDOW w AS (PARTITION BY tier_group, cluster, disease_category, species)
