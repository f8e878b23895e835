SELECT 'account_requests' AS table_name, count(*) AS row_count FROM account_requests
UNION ALL SELECT 'vehicle_submissions', count(*) FROM vehicle_submissions
UNION ALL SELECT 'removal_requests', count(*) FROM removal_requests
UNION ALL SELECT 'search_requests', count(*) FROM search_requests
