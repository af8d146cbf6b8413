-- uses: in_period_orders, orders_as_last
WITH last_orders AS (
    SELECT order_id, end_date
    FROM in_period_orders
    QUALIFY row_number() OVER (
        PARTITION BY user_subscription_id ORDER BY schedule_on DESC, order_id DESC) = 1
)
SELECT user_subscription_id, order_id,
       date_diff('microsecond', schedule_on, end_date) // 86400000000 AS no_order_days,
       last_failed_order, last_order_OTIF, last_order_issue,
       coalesce(low_rating, sum(i * rating_sum) OVER () / nullif(sum(i * valid_ratings) OVER (), 0))
           AS last_order_rating
FROM last_orders JOIN orders_as_last USING (order_id)
