-- Exported rows whose key occurs once in their run.
SELECT * FROM readable_exports
QUALIFY count(*) OVER (PARTITION BY run_label, clinic_id, disease_category, species) = 1
