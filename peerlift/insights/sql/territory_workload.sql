SELECT ship_to_sales_territory_description, count(*) AS clinics,
       sum(talk_weight)::BIGINT AS talk_weight, sum(visit_weight)::BIGINT AS visit_weight,
       sum(30 / visit_freq_days) AS visits_per_month,
       count(*) FILTER (100 * days_since_visit >= 85 * visit_freq_days) AS clinics_due,
       count(*) FILTER (days_since_visit > visit_freq_days) AS clinics_overdue
FROM contact_policy NATURAL JOIN action_recency
WHERE ship_to_sales_territory_description NOTNULL
GROUP BY 1
