SELECT ship_to_account_number, max(ship_to_account_name) AS ship_to_account_name, max(ship_to_sales_territory) AS code
FROM clinic_directory
GROUP BY ALL
