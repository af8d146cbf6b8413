-- uses: net_saving
SELECT user_id, count(*) AS period_count, count(cancelled_at) AS cancelled_periods,
       min(start_date) AS first_start,
       coalesce(sum(p.fee), 0)::DECIMAL(22, 2) AS total_fees,
       coalesce(sum(gross_saving), 0)::DECIMAL(22, 2) AS total_saving,
       rank() OVER (ORDER BY total_fees DESC) AS value_rank
FROM user_subscriptions u
LEFT JOIN subscriptions p ON p.id = subscription_id
LEFT JOIN net_saving ON user_subscription_id = u.id
WHERE is_trial = 0 AND start_date <= TIMESTAMP '2024-06-30'
GROUP BY user_id
