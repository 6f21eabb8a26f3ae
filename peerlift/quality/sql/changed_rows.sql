WITH examples AS (
    SELECT DISTINCT clinic_id, disease_category, species FROM compared_values WHERE is_changed ORDER BY ALL LIMIT 5
), shown AS (
    SELECT run_label, clinic_id, disease_category, species,
           COLUMNS('^((action|has|monthly)_.*|.*_(education_flag|classification|within_clinic|tier|cluster))$')
               AS 'shown_\1'
    FROM single_export_rows NATURAL JOIN examples
)
SELECT clinic_id, disease_category, species,
       max(COLUMNS('shown_(.*)')) FILTER (run_label = 'baseline') AS 'baseline_\1',
       max(COLUMNS('shown_(.*)')) FILTER (run_label = 'current') AS 'current_\1'
FROM shown
GROUP BY 1, 2, 3
