-- uses: table_keys
SELECT 'home' AS region, 'scheduled__2024-06-30T15.00.00+00.00' AS run_folder, 'raw' AS folder,
       table_name AS dataset, count(*) AS row_count
FROM table_keys
GROUP BY table_name
UNION ALL
SELECT region, replace(run_id, ':', '.'), 'raw', 'extract_lines', count(*)
FROM extract_lines
GROUP BY region, replace(run_id, ':', '.')
