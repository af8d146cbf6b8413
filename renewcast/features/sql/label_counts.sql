-- uses: churn_labels
SELECT actual_Y, count(*) AS subscription_count, count(*) / sum(count(*)) OVER () AS share
FROM churn_labels
WHERE actual_Y <> 'other' AND start_date BETWEEN TIMESTAMP '2023-01-01' AND TIMESTAMP '2024-05-15'
GROUP BY actual_Y
