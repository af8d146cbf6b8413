WITH first_trials AS (
    SELECT * FROM user_subscriptions
    WHERE is_trial = 1 AND start_date <= end_date
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY start_date, id) = 1
), judged AS (
    SELECT date_trunc('month', start_date)::DATE AS trial_month,
           EXISTS (SELECT 1 FROM user_subscriptions paid
                   WHERE paid.user_id = t.user_id AND paid.is_trial = 0
                     AND paid.start_date >= t.start_date
                     AND paid.start_date < t.end_date + INTERVAL 11 DAY) AS converted
    FROM first_trials t
    WHERE end_date + INTERVAL 11 DAY <= TIMESTAMP '2024-06-30'
)
SELECT trial_month, count(*) AS trial_users, count(*) FILTER (converted) AS converted_users,
       converted_users / trial_users AS conversion_rate
FROM judged
GROUP BY trial_month
