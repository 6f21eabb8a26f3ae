SELECT * FROM (
    SELECT ship_to_account_number, unnest(['visit', 'education', 'sample', 'tpr']) AS action_kind,
           unnest([l.total_visits, l.total_educations, l.total_samples, l.total_tprs]) AS logged_total,
           unnest([l.last_visit, l.last_education, l.last_sample, l.last_tpr]) AS logged_month,
           unnest([r.total_visits, r.total_educations, r.total_samples, r.total_tprs]) AS recorded_total,
           unnest([r.last_visit, r.last_education, r.last_sample, r.last_tpr]) AS recorded_date
    FROM activity_summary l JOIN action_summary r USING (ship_to_account_number)
)
WHERE logged_month > coalesce(recorded_date, DATE '-infinity')
