WITH facts AS (
    SELECT ship_to_account_number, disease_category, species, coalesce(dc_share_pct, 0) AS dc_share_pct,
           100 * dc_last_12m_sales AS part, if(clinic_last_12m_sales > 0, clinic_last_12m_sales, NULL) AS whole,
           final_monthly_opportunity > 0 AS has_room, lower(scenario_disease_category) = 'active' AS is_active,
           coalesce(nullif(concat_ws(' + ', if(dc_edu_flag = 1, 'Education', NULL),
                                     if(dc_sample_flag = 1, 'Sample', NULL)), ''), 'Talk') AS contact
    FROM assign_actions
    JOIN scored_month USING (ship_to_account_number, disease_category, species)
    LEFT JOIN category_share USING (ship_to_account_number, disease_category, species)
)
SELECT ship_to_account_number, disease_category, species, dc_share_pct,
       CASE WHEN part > 50 * whole THEN 'Maintain — Dominant Category'
            WHEN part > 10 * whole THEN if(has_room, contact || ' - Growth Opportunity — Established Category',
                                           'Maintain — Established Category, No Opportunity')
            WHEN NOT has_room THEN 'Talk — No Opportunity'
            WHEN is_active THEN contact || if(part >= whole, ' - Growth Opportunity — Emerging Category',
                                              ' - Low Penetration Opportunity')
            WHEN contact <> 'Talk' OR part >= whole THEN contact || ' - New Category Opportunity — Not Yet Established'
            ELSE 'Talk - New Category Opportunity - Introduction' END AS dc_opportunity_classification
FROM facts
