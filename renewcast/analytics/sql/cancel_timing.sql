SELECT subscription_id,
       abs(date_diff('microsecond', start_date, cancelled_at)) // 86400000000 AS canceldays,
       count(*) AS cancellations,
       count(*) FILTER (cancelled_at < start_date) AS before_start,
       count(*) FILTER (cancelled_at < end_date - INTERVAL 10 DAY) AS before_warning,
       sum(count(*)) OVER (PARTITION BY subscription_id ORDER BY canceldays)
           / sum(count(*)) OVER (PARTITION BY subscription_id) AS cumulative_share
FROM user_subscriptions
WHERE is_trial = 0 AND subscription_id IS NOT NULL AND canceldays IS NOT NULL
GROUP BY subscription_id, canceldays
