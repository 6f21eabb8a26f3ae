WITH lately AS (
    SELECT ship_to_account_number, disease_category, species, max(status) FILTER (age = 0) AS scenario_disease_category,
           max(invoice_month) FILTER (sales > 0) AS last_purchase_month
    FROM aged_spine
    GROUP BY ALL
)
SELECT lately.*, ship_to_sales_territory_description, lost_start_month, lost_monthly_sales,
       row_number() OVER w AS win_back_rank
FROM pre_loss_baseline NATURAL JOIN lately NATURAL JOIN action_summary
WHERE lost_monthly_sales > 0 AND scenario_disease_category IN ('Lost', 'Long term lost')
  AND ship_to_sales_territory_description NOTNULL
WINDOW w AS (PARTITION BY ship_to_sales_territory_description
             ORDER BY round(lost_monthly_sales, 6) DESC, ship_to_account_number, disease_category, species)
