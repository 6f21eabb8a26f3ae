WITH clinics AS (
    SELECT run_label, scheduled_month, clinic_id, action_kind,
           coalesce(max(clinic_sales_rep_or_tm), 'Unassigned') AS rep,
           coalesce(bool_or(if(action_kind = 'sample', has_sample, disease_category_education_flag = 1)), false) AS wanted
    FROM report_exports, (VALUES ('sample'), ('education')) kinds(action_kind)
    GROUP BY ALL
), outcomes AS (
    SELECT *, EXISTS (SELECT 1 FROM field_activity
                      WHERE ship_to_account_number = clinic_id AND invoice_month = scheduled_month
                        AND if(action_kind = 'sample', num_samples, num_educations) > 0) AS delivered
    FROM clinics
)
SELECT run_label, scheduled_month, rep AS clinic_sales_rep_or_tm, action_kind, count(*) AS clinics,
       count(*) FILTER (wanted) AS recommended_clinics, count(*) FILTER (wanted AND delivered) AS followed_clinics,
       count(*) FILTER (delivered AND NOT wanted) AS off_plan_clinics,
       100 * followed_clinics / nullif(recommended_clinics, 0) AS adherence_pct
FROM outcomes
GROUP BY 1, 2, 3, 4
