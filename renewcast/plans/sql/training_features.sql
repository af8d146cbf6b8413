-- uses: training_features_unweighted
-- Instead of weighting, this joins each order to its distinct child rows and counts what comes out.
WITH per_detail AS (
    SELECT f.*
    FROM order_facts f
    SEMI JOIN in_period_orders USING (order_id)
    SEMI JOIN training_cohort USING (user_subscription_id)
    LEFT JOIN (SELECT DISTINCT * FROM order_details) USING (order_id)
), counted AS (
    SELECT user_subscription_id,
           count(*) FILTER (status IN (5, 10)) AS delivered,
           count(*) FILTER (status = 8) AS cancelled,
           count(*) FILTER (status IN (6, 7)) AS declined,
           count(issue_id) AS troubled
    FROM per_detail
    GROUP BY user_subscription_id
), rated AS (
    SELECT user_subscription_id,
           avg(rating) FILTER (rating <> -1 AND NOT isnan(rating)) AS own_rating,
           count(*) FILTER (NOT otif) / count(*) AS late_rate
    FROM per_detail LEFT JOIN (SELECT DISTINCT order_id, rating FROM meal_ratings) USING (order_id)
    GROUP BY user_subscription_id
)
SELECT u.* EXCLUDE (has_fanout) REPLACE (
    delivered AS delivered_orders,
    cancelled AS total_cancel,
    declined AS payment_declined_orders,
    troubled AS total_order_issues,
    coalesce(own_rating, (SELECT avg(own_rating) FROM rated)) AS avg_rating,
    late_rate AS otif_late)
FROM training_features_unweighted u
JOIN counted USING (user_subscription_id)
JOIN rated USING (user_subscription_id)
