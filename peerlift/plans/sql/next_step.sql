WITH ladders AS (
    SELECT *, MAP {'Below 25th': 'Between 25th-75th', 'Between 25th-75th': 'Above 75th',
                   'Above 75th': 'Below 25th', 'Outliers': 'Outliers'} AS band_after,
           MAP {'Small': 'Medium', 'Medium': 'Large', 'Large': 'Outliers', 'XLarge': 'Outliers'} AS size_after
    FROM clinic_clusters
)
SELECT ship_to_account_number, ship_to_customer_tier, cluster, cluster_volume, COLUMNS('_segment_in_cluster$'),
       if(ship_to_customer_tier IN ('A', 'B'), ship_to_customer_tier, 'C') AS tier_group,
       tier_group AS next_step_tier_group,
       if(sales_segment_in_cluster = 'Above 75th', size_after[cluster], cluster) AS next_step_cluster,
       band_after[sales_segment_in_cluster] AS next_step_segment,
       tier_group AS next_step_tier_group_volume,
       if(volume_segment_in_cluster = 'Above 75th', size_after[cluster_volume], cluster_volume)
           AS next_step_cluster_volume,
       band_after[volume_segment_in_cluster] AS next_step_segment_volume
FROM ladders
