WITH steps AS (
    SELECT invoice_month, disease_category, species,
           lag(coalesce(status, 'Unknown')) OVER w AS from_status, coalesce(status, 'Unknown') AS to_status,
           coalesce(sales, 0) - coalesce(lag(sales) OVER w, 0) AS change
    FROM series_months
    WINDOW w AS (PARTITION BY ship_to_account_number, disease_category, species ORDER BY invoice_month)
)
SELECT * EXCLUDE (change), count(*) AS clinics, sum(change) AS sales_change
FROM steps
WHERE from_status NOTNULL
GROUP BY ALL
