SELECT ship_to_account_number, ship_to_account_name, m.ship_to_sales_territory_description, visit_urgency, visit_score,
       row_number() OVER w AS call_rank, disease_category AS lead_category, species AS lead_species,
           action AS lead_action
FROM monthly_recommendations m JOIN action_eligibility USING (ship_to_account_number)
WHERE visit_eligible = 1 AND clinic_disease_rank = 1
WINDOW w AS (PARTITION BY m.ship_to_sales_territory_description
       ORDER BY round(visit_score, 6) DESC, ship_to_account_number)
