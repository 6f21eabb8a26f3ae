SELECT * FROM (VALUES
    ('sales_spine', 'source', (SELECT count(*) FROM sales_spine), 12),
    ('field_activity', 'source', (SELECT count(*) FROM field_activity), 10),
    ('action_summary', 'source', (SELECT count(*) FROM action_summary), 10),
    ('clinic_directory', 'source', (SELECT count(*) FROM clinic_directory), 5),
    ('clinic_clusters', 'model', (SELECT count(*) FROM clinic_clusters), 16),
    ('next_step', 'model', (SELECT count(*) FROM next_step), 13),
    ('clinic_distributions', 'model', (SELECT count(*) FROM clinic_distributions), 6),
    ('cluster_distributions', 'model', (SELECT count(*) FROM cluster_distributions), 7),
    ('clinic_opportunity', 'model', (SELECT count(*) FROM clinic_opportunity), 40),
    ('forecast_opportunity', 'model', (SELECT count(*) FROM forecast_opportunity), 27),
    ('final_opportunity', 'model', (SELECT count(*) FROM final_opportunity), 31),
    ('monthly_recommendations', 'model', (SELECT count(*) FROM monthly_recommendations), 32),
    ('recommendation_analysis', 'model', (SELECT count(*) FROM recommendation_analysis), 29)
) sizes(table_name, kind, row_count, column_count)
