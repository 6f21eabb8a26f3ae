-- Spine rows with their age in months, 0 in the latest month.
SELECT *,
       sales_usd_disease_category AS sales,
       sales_volume_disease_category AS volume,
       scenario_disease_category AS status,
       date_diff('month', invoice_month, max(invoice_month) OVER ()) AS age,
       max(invoice_month) OVER () AS as_of
FROM sales_spine
