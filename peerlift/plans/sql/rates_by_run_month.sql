-- Run rates for the standard run month and the eleven before it.
WITH listed AS (
    SELECT s.*, r.range::DATE AS run_month,
           invoice_month = max(invoice_month) OVER (PARTITION BY r.range, ship_to_account_number) AS is_latest
    FROM sales_spine s
    JOIN range(DATE '2025-10-01', DATE '2026-10-01', INTERVAL 1 MONTH) r
      ON date_diff('month', invoice_month, r.range) BETWEEN 0 AND 11
)
SELECT run_month, ship_to_account_number, max(ship_to_customer_tier) AS ship_to_customer_tier,
       count(DISTINCT disease_category) AS num_disease_categories,
       sum(sales_usd_disease_category) AS sales_12m, sum(sales_volume_disease_category) AS volume_12m,
       least(coalesce(max(months_since_new_or_recover_scenario_clinic) FILTER (is_latest), 12), 12) AS active_months,
       sales_12m::DOUBLE / nullif(active_months, 0) AS monthly_sales,
       volume_12m::DOUBLE / nullif(active_months, 0) AS monthly_volume
FROM listed
GROUP BY run_month, ship_to_account_number
