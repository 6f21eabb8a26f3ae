SELECT s.ship_to_account_number,
       if(a.ship_to_account_number ISNULL, 'no action summary', 'no territory') AS drop_reason,
       count(DISTINCT (disease_category, species)) AS series_count,
       coalesce(sum(sales) FILTER (age <= 11), 0) AS sales_12m
FROM aged_spine s LEFT JOIN action_summary a USING (ship_to_account_number)
WHERE ship_to_sales_territory_description ISNULL
GROUP BY ALL
