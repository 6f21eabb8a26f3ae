SELECT run_label, avg(monthly_opportunity) AS opp_mean, median(monthly_opportunity) AS opp_median,
       max(monthly_opportunity) AS opp_max, 100 * count(*) FILTER (monthly_opportunity = 0) / count(*) AS zero_pct,
       100 * count(*) FILTER (monthly_opportunity_volume <> 0) / count(*) AS volume_nonzero_pct
FROM readable_exports
WHERE run_label IN ('current', 'baseline')
GROUP BY ALL
