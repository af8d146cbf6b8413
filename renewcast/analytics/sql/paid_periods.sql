SELECT * FROM user_subscriptions WHERE is_trial = 0 AND start_date <= end_date
