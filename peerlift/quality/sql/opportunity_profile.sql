SELECT run_label, avg(amount) AS opp_mean, median(amount) AS opp_median, max(amount) AS opp_max,
       100 * avg((amount = 0)::INT) AS zero_pct,
       100 * count(*) FILTER (monthly_opportunity_volume <> 0) / count(*) AS volume_nonzero_pct
FROM (SELECT *, coalesce(monthly_opportunity, 0) AS amount FROM readable_exports)
GROUP BY ALL
