SELECT ship_to_account_number, disease_category, species, min(invoice_month) AS lost_start_month
FROM (
    SELECT *, lead(status) OVER (PARTITION BY ship_to_account_number, disease_category, species
        ORDER BY invoice_month) AS next
    FROM series_months
)
WHERE status IN ('Lost', 'Long term lost') AND next IN ('Lost', 'Long term lost')
GROUP BY ALL
