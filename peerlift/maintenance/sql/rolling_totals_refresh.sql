SELECT ship_to_account_number, disease_category, species, as_of, sum(sales_usd_disease_category) AS sales_12m,
       sum(sales_volume_disease_category) AS volume_12m, count(DISTINCT invoice_month) AS months_present
FROM (SELECT *, max(invoice_month) OVER () AS as_of FROM spine_upsert)
WHERE date_diff('month', invoice_month, as_of) <= 11
GROUP BY ALL
