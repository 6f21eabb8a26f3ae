SELECT coalesce(ship_to_sales_territory_description, 'Unassigned') AS territory, invoice_month,
       coalesce(sum(num_visit_calls), 0)::DECIMAL(28, 3) AS visits,
       coalesce(sum(num_educations), 0)::DECIMAL(28, 3) AS educations,
       coalesce(sum(num_samples), 0)::DECIMAL(28, 3) AS samples,
       coalesce(sum(num_tprs), 0)::DECIMAL(28, 3) AS tprs,
       count(DISTINCT ship_to_account_number) FILTER (num_samples > 0) AS sampled_clinics,
       sampled_clinics > 14 AS over_cap, max(loaded_at) AS last_loaded_at
FROM field_activity LEFT JOIN action_summary USING (ship_to_account_number)
WHERE ship_to_account_number NOTNULL AND invoice_month NOTNULL
GROUP BY 1, 2
