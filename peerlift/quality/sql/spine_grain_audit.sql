WITH months AS (
    SELECT ship_to_account_number, disease_category, species, invoice_month, age,
           count(*) AS copies, count(DISTINCT status) AS statuses
    FROM aged_spine
    GROUP BY ALL
)
SELECT ship_to_account_number, disease_category, species,
       min(invoice_month) AS first_month, max(invoice_month) AS last_month, sum(copies)::BIGINT AS row_count,
       count(*) FILTER (copies > 1) AS repeated_months, count(*) FILTER (statuses > 1) AS conflicting_months,
       max(age) + 1 - count(*) AS missing_months
FROM months
GROUP BY ALL
HAVING repeated_months + missing_months > 0
