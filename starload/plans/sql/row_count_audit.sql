SELECT 'landing' AS table_name, count(*) AS row_count FROM landing
UNION ALL SELECT 'stored_bronze', count(*) FROM stored_bronze
UNION ALL SELECT 'stored_branches', count(*) FROM stored_branches
UNION ALL SELECT 'stored_dealers', count(*) FROM stored_dealers
UNION ALL SELECT 'stored_models', count(*) FROM stored_models
UNION ALL SELECT 'stored_dates', count(*) FROM stored_dates
UNION ALL SELECT 'stored_facts', count(*) FROM stored_facts
