-- uses: training_cohort
WITH first_periods AS (
    SELECT user_subscription_id FROM churn_labels
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY start_date NULLS LAST, user_subscription_id) = 1
)
SELECT CASE WHEN subscription_type = 'renew' THEN 'continuing'
            WHEN user_subscription_id IN (SELECT * FROM first_periods) THEN 'first_period'
            ELSE 'before_long_gap' END AS basis,
       subscription_type,
       count(*) AS subscription_count,
       count(*) FILTER (actual_Y = 'cancel') AS cancelled,
       cancelled / subscription_count AS cancel_rate
FROM training_cohort
GROUP BY basis, subscription_type
