SELECT ship_to_account_number, ship_to_sales_territory_description,
       coalesce(DATE '2026-09-02' - last_visit, 365)::INT AS days_since_visit,
       coalesce(DATE '2026-09-02' - last_education, 365)::INT AS days_since_education,
       coalesce(DATE '2026-09-02' - last_sample, 365)::INT AS days_since_sample,
       days_since_education / 30 AS months_since_education,
       days_since_sample / 30 AS months_since_sample
FROM (SELECT DISTINCT ship_to_account_number FROM sales_spine)
LEFT JOIN action_summary USING (ship_to_account_number)
