SELECT invoice_month, disease_category, species, count(*) AS clinics,
       count(*) FILTER (sales_usd_disease_category > 0) AS buying_clinics,
       coalesce(sum(sales_usd_disease_category), 0) AS sales, coalesce(sum(sales_volume_disease_category), 0) AS volume,
       max(extracted_at) AS last_extracted_at
FROM winning_revisions
GROUP BY ALL
