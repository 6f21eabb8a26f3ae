WITH logged AS (
    SELECT ship_to_account_number, invoice_month, unnest(['visit', 'education', 'sample', 'tpr']) AS action_kind,
           unnest([num_visit_calls, num_educations, num_samples, num_tprs]) AS times
    FROM field_activity
    WHERE invoice_month >= (SELECT min(invoice_month) + INTERVAL 3 MONTH FROM sales_spine)
      AND invoice_month <= (SELECT max(invoice_month) - INTERVAL 3 MONTH FROM sales_spine)
), compared AS (
    SELECT ship_to_account_number, e.invoice_month, action_kind,
           coalesce(sum(sales) FILTER (date_diff('month', s.invoice_month, e.invoice_month) IN (1, 2, 3)), 0)
               AS earlier,
           coalesce(sum(sales) FILTER (date_diff('month', e.invoice_month, s.invoice_month) IN (1, 2, 3)), 0) AS later
    FROM (SELECT DISTINCT * EXCLUDE (times) FROM logged WHERE times > 0) e
    JOIN (SELECT ship_to_account_number, invoice_month, sum(sales) AS sales FROM aged_spine GROUP BY ALL) s
         USING (ship_to_account_number)
    GROUP BY ALL
)
SELECT action_kind, invoice_month, count(*) AS event_count, count(*) FILTER (later > earlier) AS improved_count,
       sum(earlier) AS sales_before, sum(later) AS sales_after,
       if(sales_before > 0, sales_after::DOUBLE / sales_before::DOUBLE, NULL) AS sales_ratio
FROM compared
GROUP BY 1, 2
