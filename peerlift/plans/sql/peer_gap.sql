SELECT ship_to_account_number, disease_category, species,
       gap AS sales_gap, reachable AS new_total_sales, best_share AS max_share
FROM sizing_by_measure
WHERE measure = 'sales'
