-- The first column of every row of the seven tables.
SELECT 'subscriptions' AS table_name, id AS first_key FROM subscriptions
UNION ALL SELECT 'user_subscriptions', id FROM user_subscriptions
UNION ALL SELECT 'meal_orders', id FROM meal_orders
UNION ALL SELECT 'order_details', order_id FROM order_details
UNION ALL SELECT 'order_issue', order_id FROM order_issue
UNION ALL SELECT 'meal_ratings', order_id FROM meal_ratings
UNION ALL SELECT 'order_histories', order_id FROM order_histories
