WITH means AS (
    SELECT tier_group, cluster, disease_category, species,
           avg(sales) / 12 AS cluster_avg_monthly_sales, avg(volume) / 12 AS cluster_avg_monthly_volume
    FROM trailing_totals JOIN next_step USING (ship_to_account_number)
    WHERE cluster NOTNULL
    GROUP BY ALL
), baskets AS (
    SELECT tier_group, cluster, sum(cluster_avg_monthly_sales) AS dollars, sum(cluster_avg_monthly_volume) AS pounds
    FROM means
    GROUP BY ALL
)
SELECT means.*,
       if(abs(dollars) > 1e-11, cluster_avg_monthly_sales / dollars, NULL) AS cluster_dc_share,
       if(abs(pounds) > 1e-11, cluster_avg_monthly_volume / pounds, NULL) AS cluster_dc_share_volume
FROM means JOIN baskets USING (tier_group, cluster)
