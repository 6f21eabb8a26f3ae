SELECT ship_to_account_number,
       coalesce(sum(num_visit_calls), 0)::DECIMAL(28, 3) AS total_visits,
       coalesce(sum(num_educations), 0)::DECIMAL(28, 3) AS total_educations,
       coalesce(sum(num_samples), 0)::DECIMAL(28, 3) AS total_samples,
       coalesce(sum(num_tprs), 0)::DECIMAL(28, 3) AS total_tprs,
       max(invoice_month) FILTER (num_visit_calls > 0) AS last_visit,
       max(invoice_month) FILTER (num_educations > 0) AS last_education,
       max(invoice_month) FILTER (num_samples > 0) AS last_sample,
       max(invoice_month) FILTER (num_tprs > 0) AS last_tpr
FROM field_activity
WHERE ship_to_account_number NOTNULL
GROUP BY ALL
