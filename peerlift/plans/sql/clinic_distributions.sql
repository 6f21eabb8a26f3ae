SELECT ship_to_account_number, disease_category, species, month(invoice_month)::INT AS month_number,
       sum(sales)::DOUBLE / nullif(sum(sum(sales)) OVER w, 0)::DOUBLE AS clinic_sales_distribution_monthly,
       sum(volume)::DOUBLE / nullif(sum(sum(volume)) OVER w, 0)::DOUBLE AS clinic_volume_distribution_monthly
FROM aged_spine
WHERE status IN ('Active', 'New', 'Recover')
GROUP BY 1, 2, 3, 4
WINDOW w AS (PARTITION BY ship_to_account_number, disease_category, species)
