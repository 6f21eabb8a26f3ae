SELECT f.*, a.* EXCLUDE (ship_to_account_number),
       coalesce(sales, 0)::DOUBLE AS total_ly_sales, coalesce(volume, 0)::DOUBLE AS total_ly_volume
FROM (
    SELECT COLUMNS(lambda name: NOT regexp_matches(name, 'distribution|months_opportunity|month_number'))
    FROM forecast_opportunity
) f
LEFT JOIN action_summary a USING (ship_to_account_number)
LEFT JOIN trailing_totals USING (ship_to_account_number, disease_category, species)
