-- One row per run month, clinic and measure, with its pool's thresholds and its size class.
WITH measured AS (
    SELECT run_month, ship_to_account_number,
           CASE WHEN ship_to_customer_tier IN ('A', 'B') THEN 'AB'
               WHEN ship_to_customer_tier = 'C' THEN 'C' END AS pool,
           unnest(['sales', 'volume']) AS measure, unnest([monthly_sales, monthly_volume]) AS rate
    FROM rates_by_run_month
), with_cut AS (
    SELECT *, if(pool = 'AB', quantile_cont(rate, 0.95) OVER w, quantile_cont(rate, 0.97) OVER w) AS outlier_cut,
           if(outlier_cut - rate > 1e-7, rate, NULL) AS ordinary
    FROM measured
    WINDOW w AS (PARTITION BY run_month, pool, measure)
), with_limits AS (
    SELECT *, if(pool = 'AB', quantile_cont(ordinary, 0.33) OVER v, quantile_cont(ordinary, 0.3) OVER v) AS small_max,
           if(pool = 'AB', quantile_cont(ordinary, 0.6) OVER v, quantile_cont(ordinary, 0.7) OVER v) AS medium_max,
           if(pool = 'AB', quantile_cont(ordinary, 0.9) OVER v, NULL) AS large_max
    FROM with_cut
    WINDOW v AS (PARTITION BY run_month, pool, measure)
)
SELECT *, CASE WHEN pool IS NULL THEN NULL
               WHEN outlier_cut - rate <= 1e-7 THEN 'Outliers'
               WHEN rate - small_max <= 1e-7 THEN 'Small'
               WHEN rate - medium_max <= 1e-7 THEN 'Medium'
               WHEN pool = 'C' OR rate - large_max <= 1e-7 THEN 'Large'
               ELSE 'XLarge' END AS size_class
FROM with_limits
