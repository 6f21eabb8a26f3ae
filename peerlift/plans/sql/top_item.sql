SELECT DISTINCT ON (ship_to_account_number)
       ship_to_account_number, disease_category AS top_category, species AS top_species, sales AS top_sales_12m
FROM trailing_totals
ORDER BY sales DESC NULLS LAST, disease_category, species
