WITH labels AS (
    UNPIVOT (SELECT * FROM report_exports WHERE run_label IN ('current', 'production'))
    ON scenario_clinic_disease_category, action_recommendation, disease_category_opportunity_classification
    INTO NAME column_name VALUE label
), shares AS (
    SELECT run_label, column_name, label, count(*) AS n,
           round_even(1000 * count(*) / sum(count(*)) OVER (PARTITION BY run_label, column_name), 0) / 10 AS pct
    FROM labels
    GROUP BY 1, 2, 3
)
SELECT column_name, label,
       max(if(run_label = 'current', n, 0)) AS current_rows,
       max(if(run_label = 'production', n, 0)) AS production_rows,
       max(if(run_label = 'current', pct, 0)) AS current_pct,
       max(if(run_label = 'production', pct, 0)) AS production_pct
FROM shares
GROUP BY ALL
