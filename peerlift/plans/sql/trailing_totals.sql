SELECT ship_to_account_number, disease_category, species, sum(sales) AS sales, sum(volume) AS volume,
       sum(sum(sales)) OVER clinic AS clinic_sales, sum(sum(volume)) OVER clinic AS clinic_volume
FROM aged_spine
WHERE age <= 11
GROUP BY ship_to_account_number, disease_category, species
WINDOW clinic AS (PARTITION BY ship_to_account_number)
