SELECT DISTINCT ON (ship_to_account_number, disease_category, species, invoice_month) *
FROM spine_revisions
ORDER BY extracted_at DESC, revision_id DESC
