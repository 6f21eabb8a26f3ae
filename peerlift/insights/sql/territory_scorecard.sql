SELECT ship_to_sales_territory_description, count(DISTINCT ship_to_account_number) AS clinics,
       count(DISTINCT ship_to_account_number) FILTER (has_sample) AS sampled_clinics,
       count(DISTINCT ship_to_account_number) FILTER (is_education_selected) AS education_clinics,
       count(*) FILTER (is_education_selected) AS education_rows,
       sum(disease_opportunity) AS total_opportunity,
       sum(disease_opportunity * greatest(dc_edu_flag, dc_sample_flag)) AS covered_opportunity,
       sum(if(scenario_disease_category IN ('Lost', 'Long term lost'), disease_opportunity, 0)) AS lost_opportunity,
       covered_opportunity / nullif(total_opportunity, 0) AS covered_share
FROM monthly_recommendations
GROUP BY 1
