-- uses: churn_labels
WITH months AS (
    SELECT date_trunc('month', start_date)::DATE AS start_month, subscription_id,
           count(*) FILTER (actual_Y = 'cancel') AS cancelled,
           count(*) FILTER (actual_Y = 'renew') AS renewed,
           count(*) FILTER (actual_Y = 'other') AS lapsed,
           cancelled / nullif(cancelled + renewed, 0) AS churn_rate,
           coalesce(sum(fee) FILTER (actual_Y <> 'renew'), 0)::DECIMAL(22, 2) AS lost_fees
    FROM churn_labels
    WHERE start_date IS NOT NULL
    GROUP BY start_month, subscription_id
)
SELECT m.* EXCLUDE (lost_fees), earlier.churn_rate AS previous_rate, m.lost_fees
FROM months m
LEFT JOIN months earlier ON earlier.subscription_id = m.subscription_id
 AND earlier.start_month + INTERVAL 1 MONTH = m.start_month
