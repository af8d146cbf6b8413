-- uses: churn_labels
SELECT * EXCLUDE (lapsed)
FROM churn_labels
WHERE actual_Y <> 'other'
  AND start_date BETWEEN TIMESTAMP '2023-01-01' AND TIMESTAMP '2024-05-15'
  AND (end_date IS NULL OR end_date < start_date + INTERVAL 32 DAY)
