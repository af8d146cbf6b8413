-- uses: training_cohort, activity_totals, net_saving, average_rating, late_rate_ranking
-- uses: last_order_features
WITH filled AS (
    SELECT l.user_subscription_id,
           coalesce(low_rating,
                    sum(i * rating_sum) OVER () / nullif(sum(i * valid_ratings) OVER (), 0))
               AS last_order_rating,
           CASE WHEN imputed THEN avg(avg_rating) FILTER (NOT imputed) OVER ()
                ELSE avg_rating END AS avg_rating
    FROM training_cohort
    JOIN last_order_features l USING (user_subscription_id)
    JOIN average_rating USING (user_subscription_id)
    JOIN orders_as_last USING (order_id)
)
SELECT user_subscription_id, filled.last_order_rating, last_failed_order, last_order_OTIF,
       last_order_issue, subscription_type, saving::DOUBLE AS saving, delivered_orders, avg_rating,
       total_order_issues, payment_declined_orders, total_cancel, no_order_days,
       no_order_days AS remaining_days_sub, otif_late, order_cancel, payment_fail, issue_count,
       actual_Y,
       user_subscription_id IN (
           SELECT user_subscription_id FROM order_facts SEMI JOIN in_period_orders USING (order_id)
           WHERE detail_rows > 1 OR rating_rows > 1) AS has_fanout
FROM training_cohort
JOIN filled USING (user_subscription_id)
JOIN last_order_features USING (user_subscription_id)
JOIN activity_totals USING (user_subscription_id)
JOIN net_saving USING (user_subscription_id)
JOIN late_rate_ranking USING (user_subscription_id)
