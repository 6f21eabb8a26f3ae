SELECT ship_to_account_number, disease_category, species, ship_to_sales_territory_description, edu_score,
       (17 * count(DISTINCT ship_to_account_number) FILTER (edu_score > 0) OVER w + 99) // 100 AS edu_target,
       CASE WHEN edu_score > 0
            THEN row_number() OVER (w ORDER BY round(edu_score, 6) DESC, ship_to_account_number, disease_category,
                species)
       END AS edu_rank,
       coalesce(edu_rank <= edu_target, false) AS is_education_selected
FROM education_score
WINDOW w AS (PARTITION BY ship_to_sales_territory_description)
