-- uses: training_cohort
WITH counted AS (
    SELECT user_subscription_id, end_date - INTERVAL 10 DAY AS cutoff, actual_Y, id AS order_id,
           schedule_on, status AS order_status
    FROM training_cohort JOIN meal_orders USING (user_subscription_id)
    WHERE schedule_on BETWEEN start_date AND cutoff AND (cancelled_at <= cutoff) IS NOT TRUE
), troubled AS (
    SELECT DISTINCT order_id, true AS has_issue
    FROM counted JOIN order_issue USING (order_id)
    WHERE created_at <= cutoff AND issue_id IS NOT NULL
), rated AS (
    SELECT user_subscription_id, avg(rating) AS mean_rating
    FROM (SELECT DISTINCT user_subscription_id, order_id, rating
          FROM counted JOIN meal_ratings USING (order_id)
          WHERE created_at <= cutoff AND rating <> -1 AND NOT isnan(rating))
    GROUP BY user_subscription_id
), top AS (
    SELECT order_id,
           status = 5 AND abs(date_diff('microsecond', created_at, expected_time)) > 900e6 AS late
    FROM counted JOIN order_histories USING (order_id)
    WHERE created_at <= cutoff
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY status DESC NULLS LAST, created_at, expected_time NULLS LAST) = 1
)
SELECT user_subscription_id, cutoff, actual_Y,
       count(*) AS order_count,
       count(*) FILTER (order_status IN (5, 10)) AS delivered_orders,
       count(*) FILTER (order_status = 8) AS total_cancel,
       count(*) FILTER (order_status IN (6, 7)) AS payment_declined_orders,
       count(has_issue) AS total_order_issues,
       min(mean_rating) AS avg_rating,
       count(*) FILTER (late) / count(*) AS otif_late,
       date_diff('microsecond', max(schedule_on), cutoff) // 86400000000 AS no_order_days
FROM counted
LEFT JOIN troubled USING (order_id)
LEFT JOIN top USING (order_id)
LEFT JOIN rated USING (user_subscription_id)
GROUP BY user_subscription_id, cutoff, actual_Y
