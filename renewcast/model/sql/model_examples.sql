-- uses: rounded_training_features
SELECT min(user_subscription_id) AS user_subscription_id,
       last_failed_order, last_order_OTIF, last_order_issue,
       (subscription_type = 'renew')::INT AS subscription_type,
       delivered_orders, avg_rating, total_order_issues, payment_declined_orders, total_cancel,
       no_order_days, otif_late,
       arg_min(actual_Y, user_subscription_id) AS actual_Y,
       count(*) AS merged_rows,
       count(*) FILTER (actual_Y = 'cancel') AS cancel_rows
FROM rounded_training_features
GROUP BY ALL
