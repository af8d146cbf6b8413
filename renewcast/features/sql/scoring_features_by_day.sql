-- uses: scoring_cohorts_by_day, orders_as_last
WITH counted AS (
    SELECT *
    FROM scoring_cohorts_by_day JOIN orders_as_last USING (user_subscription_id)
    WHERE schedule_on BETWEEN start_date AND as_of
), totals AS (
    SELECT as_of, user_subscription_id,
           bool_or(status = 5 AND detail_rows > 0) AS qualifies,
           coalesce(sum(order_saving) FILTER (status = 5), 0) AS gross_saving,
           count(*) FILTER (status IN (5, 10)) AS delivered_orders,
           sum(rating_sum) / nullif(sum(valid_ratings), 0) AS own_rating,
           count(issue_id) AS total_order_issues,
           count(*) FILTER (status IN (6, 7)) AS payment_declined_orders,
           count(*) FILTER (status = 8) AS total_cancel,
           count(*) FILTER (NOT otif) / count(*) AS late_rate,
           count(DISTINCT schedule_on) FILTER (status = 8) AS order_cancel,
           count(DISTINCT schedule_on) FILTER (status IN (6, 7)) AS payment_fail,
           count(DISTINCT schedule_on) FILTER (issue_id IS NOT NULL) AS issue_count
    FROM counted
    GROUP BY as_of, user_subscription_id
), last_orders AS (
    SELECT * FROM counted
    QUALIFY row_number() OVER (
        PARTITION BY as_of, user_subscription_id ORDER BY schedule_on DESC, order_id DESC) = 1
), filled AS (
    SELECT *,
           coalesce(low_rating, sum(i * rating_sum) OVER same_day
                                / nullif(sum(i * valid_ratings) OVER same_day, 0)) AS last_rating,
           coalesce(own_rating, avg(own_rating) OVER same_day) AS mean_rating
    FROM totals JOIN last_orders USING (as_of, user_subscription_id)
    WINDOW same_day AS (PARTITION BY as_of)
)
SELECT as_of::DATE AS as_of, user_subscription_id,
       round_even(last_rating * 10, 0) / 10 AS last_order_rating,
       last_failed_order, last_order_OTIF, last_order_issue, subscription_type,
       round_even((gross_saving - fee)::DOUBLE * 10, 0) / 10 AS saving,
       delivered_orders,
       round_even(mean_rating * 10, 0) / 10 AS avg_rating,
       total_order_issues, payment_declined_orders, total_cancel,
       date_diff('microsecond', schedule_on, filled.as_of) // 86400000000 AS no_order_days,
       date_diff('microsecond', filled.as_of, end_date) // 86400000000 AS remaining_days_sub,
       round_even((late_rate * 100) * 10, 0) / 10 AS otif_late,
       order_cancel, payment_fail, issue_count, actual_Y, cancelled_at
FROM filled
WHERE qualifies
