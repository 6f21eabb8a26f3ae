WITH places AS (
    SELECT DISTINCT ON (ship_to_account_number) * FROM clinic_directory
    ORDER BY ship_to_sales_territory DESC NULLS LAST, ship_to_sales_district DESC NULLS LAST,
             ship_to_sales_region DESC NULLS LAST
), levels AS (
    SELECT *, unnest([0, 1, 2, 3]) AS depth FROM forecast_opportunity LEFT JOIN places USING (ship_to_account_number)
)
SELECT forecast_month, ['total', 'region', 'district', 'territory'][depth + 1] AS rollup_level,
       if(depth >= 1, coalesce(ship_to_sales_region, 'Unassigned'), 'All') AS ship_to_sales_region,
       if(depth >= 2, coalesce(ship_to_sales_district, 'Unassigned'), 'All') AS ship_to_sales_district,
       if(depth >= 3, coalesce(ship_to_sales_territory, 'Unassigned'), 'All') AS ship_to_sales_territory,
       count(DISTINCT ship_to_account_number) AS clinics, sum(final_monthly_opportunity) AS opportunity,
       sum(ly_monthly_sales::DECIMAL(38, 6))::DOUBLE AS ly_sales
FROM levels
GROUP BY 1, 2, 3, 4, 5
