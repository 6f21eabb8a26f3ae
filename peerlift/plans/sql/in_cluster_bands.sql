WITH measured AS (
    SELECT ship_to_account_number, working_label, cluster_volume, unnest([true, false]) AS is_sales,
           unnest([working_label, cluster_volume]) AS label, unnest([monthly_sales, monthly_volume]) AS rate
    FROM size_segments JOIN assortment_segments USING (ship_to_account_number)
), banded AS (
    SELECT *, CASE WHEN label = 'Outliers' THEN label
                   WHEN label NOTNULL AND rate - quantile_cont(rate, 0.25) OVER w <= 1e-7 THEN 'Below 25th'
                   WHEN label NOTNULL AND rate - quantile_cont(rate, 0.75) OVER w > 1e-7 THEN 'Above 75th'
                   ELSE 'Between 25th-75th' END AS band
    FROM measured
    WINDOW w AS (PARTITION BY is_sales, label)
)
SELECT ship_to_account_number, working_label, cluster_volume,
       max(band) FILTER (is_sales) AS sales_segment_in_cluster,
       max(band) FILTER (NOT is_sales) AS volume_segment_in_cluster
FROM banded
GROUP BY ALL
