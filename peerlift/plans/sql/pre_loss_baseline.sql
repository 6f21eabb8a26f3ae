SELECT ship_to_account_number, disease_category, species, lost_start_month,
       sum(sales)::DOUBLE / 12 AS lost_monthly_sales, sum(volume)::DOUBLE / 12 AS lost_monthly_volume
FROM lost_onset JOIN series_months USING (ship_to_account_number, disease_category, species)
WHERE date_diff('month', invoice_month, lost_start_month) BETWEEN 5 AND 15
GROUP BY ALL
