SELECT * FROM user_subscriptions ORDER BY id LIMIT 5
