SELECT ship_to_account_number, invoice_month, count(*) AS row_count,
       sum(coalesce(sales_usd_disease_category, 0)) AS item_sales,
       min(sales_usd_clinic) AS stated_min, max(sales_usd_clinic) AS stated_max
FROM sales_spine
GROUP BY ALL
HAVING stated_min ISNULL OR stated_min <> item_sales OR stated_max <> item_sales
