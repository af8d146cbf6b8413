-- uses: training_features
WITH first_details AS (
    SELECT * FROM order_details
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY user_delivery_time NULLS LAST, total_saving NULLS LAST) = 1
)
SELECT t.*, u.user_id, u.start_date, u.end_date, u.cancelled_at, promo_id, fee,
       CASE WHEN lapsed THEN 'other' END AS no_renew,
       f.order_id, schedule_on, status,
       max(schedule_on) OVER period AS last_order_sub,
       user_delivery_time, total_saving, issue_id,
       coalesce(low_rating, CASE WHEN sum(valid_ratings) OVER period > 0 THEN avg_rating END)
           AS rating,
       history_status, expected_time, created_at, f.diff, otif
FROM training_features t
JOIN churn_labels USING (user_subscription_id)
JOIN order_facts f USING (user_subscription_id)
JOIN user_subscriptions u ON u.id = t.user_subscription_id
LEFT JOIN first_details USING (order_id)
LEFT JOIN top_status_history top ON top.order_id = f.order_id AND history_status = 5
WHERE schedule_on BETWEEN u.start_date AND u.end_date
WINDOW period AS (PARTITION BY t.user_subscription_id)
