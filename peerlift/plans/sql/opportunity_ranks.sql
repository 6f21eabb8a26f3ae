SELECT ship_to_account_number, disease_category, species, ship_to_sales_territory_description,
       opp_next_month AS disease_opportunity,
       row_number() OVER in_clinic AS clinic_disease_rank, row_number() OVER in_territory AS territory_disease_rank
FROM score_features
WHERE ship_to_sales_territory_description NOTNULL
WINDOW in_clinic AS (PARTITION BY ship_to_account_number
       ORDER BY round(opp_next_month, 6) DESC, disease_category, species),
       in_territory AS (PARTITION BY ship_to_sales_territory_description, disease_category, species
                        ORDER BY round(opp_next_month, 6) DESC, ship_to_account_number)
