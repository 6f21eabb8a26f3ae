WITH spells AS (
    SELECT * FROM series_months
    QUALIFY bool_and(coalesce(status IN ('Lost', 'Long term lost'), false))
            OVER (PARTITION BY ship_to_account_number, disease_category, species ORDER BY invoice_month DESC)
)
SELECT ship_to_account_number, disease_category, species, max(invoice_month) AS latest_month,
       arg_max(status, invoice_month) AS scenario_disease_category, min(invoice_month) AS lost_since,
       count(*) AS lost_months
FROM spells
GROUP BY ALL
