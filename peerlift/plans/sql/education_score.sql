WITH raw AS (
    SELECT f.*, (least(greatest(days_since_education, 360), 540) - 360) / 9 AS anxiety_bonus,
           (base_score + anxiety_bonus) * cbrt(opp_next_month) AS edu_score_raw
    FROM score_features f
    JOIN percentile_score USING (ship_to_account_number, disease_category, species)
    JOIN action_recency USING (ship_to_account_number)
), relative AS (
    SELECT *, 100 * edu_score_raw / nullif(max(edu_score_raw) OVER territory, 0) AS scaled
    FROM raw
    WINDOW territory AS (PARTITION BY ship_to_sales_territory_description)
)
SELECT ship_to_account_number, disease_category, species, ship_to_sales_territory_description, anxiety_bonus,
       edu_score_raw, if(round(scaled, 6) >= 25 AND round(expected_6m, 6) >= 300, scaled, 0) AS edu_score
FROM relative
