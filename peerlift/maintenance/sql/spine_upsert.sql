SELECT * FROM sales_spine ANTI JOIN spine_revisions USING (ship_to_account_number, disease_category, species,
       invoice_month)
UNION ALL BY NAME
SELECT * EXCLUDE (revision_id, extracted_at) FROM winning_revisions
