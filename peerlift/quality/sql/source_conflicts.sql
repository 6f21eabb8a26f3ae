SELECT ship_to_account_number, attribute, count(*) AS value_count, count(value) < count(*) AS has_null,
       min(value) AS least_value, max(value) AS greatest_value
FROM (
    SELECT ship_to_account_number, 'tier' AS attribute, ship_to_customer_tier AS value FROM sales_spine
    UNION SELECT ship_to_account_number, 'name', ship_to_account_name FROM clinic_directory
    UNION SELECT ship_to_account_number, 'territory_code', ship_to_sales_territory FROM clinic_directory
)
GROUP BY ALL
HAVING count(*) > 1
