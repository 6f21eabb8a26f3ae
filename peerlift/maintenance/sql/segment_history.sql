WITH by_sales AS (SELECT * FROM classes_by_run_month WHERE measure = 'sales')
SELECT r.run_month, r.ship_to_account_number, ship_to_customer_tier, monthly_sales,
       c.size_class AS sales_segment, p.size_class AS previous_segment
FROM rates_by_run_month r
JOIN by_sales c USING (run_month, ship_to_account_number)
LEFT JOIN by_sales p
       ON p.ship_to_account_number = r.ship_to_account_number AND p.run_month = r.run_month - INTERVAL 1 MONTH
