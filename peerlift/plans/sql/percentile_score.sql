SELECT ship_to_account_number, disease_category, species, ship_to_sales_territory_description, tier_group,
       100 * count(*) OVER (w ORDER BY round(expected_6m, 6)) / count(*) OVER w AS pct_opportunity,
       100 * count(*) OVER (w ORDER BY round(growth_pct, 6)) / count(*) OVER w AS pct_growth,
       100 * count(*) OVER (w ORDER BY round(trend_pct, 6)) / count(*) OVER w AS pct_trend,
       100 * count(*) OVER (w ORDER BY pct_new_prod) / count(*) OVER w AS pct_new,
       (pct_opportunity + pct_growth + pct_trend + pct_new) / 4 AS base_score
FROM score_features
WINDOW w AS (PARTITION BY ship_to_sales_territory_description, tier_group)
