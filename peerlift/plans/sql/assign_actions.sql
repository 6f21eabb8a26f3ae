SELECT ship_to_account_number, disease_category, species, e.ship_to_sales_territory_description,
       if(is_education_selected, 'EDUCATION', if(just_visited_flag = 1, 'POST-VISIT ', '') || 'FOLLOW-UP')
           || if(has_sample, ' + SAMPLE', '') AS action,
       is_education_selected::INT AS dc_edu_flag, has_sample::INT AS dc_sample_flag
FROM education_allocation e
JOIN action_eligibility USING (ship_to_account_number)
JOIN sample_allocation USING (ship_to_account_number)
