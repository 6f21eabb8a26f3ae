-- One row per series and month.
SELECT ship_to_account_number, disease_category, species, invoice_month, age, as_of,
       sum(sales) AS sales, sum(volume) AS volume,
       max(status) AS status, max(scenario_clinic) AS clinic_status, max(ship_to_customer_tier) AS tier
FROM aged_spine
GROUP BY ALL
