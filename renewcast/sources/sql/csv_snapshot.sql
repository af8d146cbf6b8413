WITH marked AS (
    SELECT 'subscriptions' AS table_name, true AS is_row, * FROM subscriptions
    UNION ALL BY NAME
    SELECT 'user_subscriptions' AS table_name, true AS is_row, * FROM user_subscriptions
    UNION ALL BY NAME SELECT 'meal_orders' AS table_name, true AS is_row, * FROM meal_orders
    UNION ALL BY NAME SELECT 'order_details' AS table_name, true AS is_row, * FROM order_details
    UNION ALL BY NAME SELECT 'order_issue' AS table_name, true AS is_row, * FROM order_issue
    UNION ALL BY NAME SELECT 'meal_ratings' AS table_name, true AS is_row, * FROM meal_ratings
    UNION ALL BY NAME SELECT 'order_histories' AS table_name, true AS is_row, * FROM order_histories
), cells AS (
    SELECT *
    FROM (SELECT table_name, is_row, nullif(COLUMNS(* EXCLUDE (table_name, is_row))::VARCHAR, '')
          FROM marked)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name, is_row))))
), declared(table_name, column_name) AS (
    SELECT 'subscriptions', unnest(['id', 'fee'])
    UNION ALL SELECT 'user_subscriptions', unnest(['id', 'user_id', 'start_date', 'end_date',
        'cancelled_at', 'is_trial', 'subscription_id', 'promo_id'])
    UNION ALL SELECT 'meal_orders', unnest(['id', 'schedule_on', 'status', 'user_subscription_id'])
    UNION ALL SELECT 'order_details', unnest(['order_id', 'user_delivery_time', 'total_saving'])
    UNION ALL SELECT 'order_issue', unnest(['order_id', 'issue_id', 'created_at', 'note'])
    UNION ALL SELECT 'meal_ratings', unnest(['order_id', 'rating', 'created_at', 'remark'])
    UNION ALL SELECT 'order_histories',
        unnest(['order_id', 'status', 'expected_time', 'created_at'])
)
SELECT table_name, column_name, count(is_row) AS row_count,
       count(is_row) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count,
       CASE WHEN column_name IN ('user_delivery_time', 'note', 'remark')
            THEN coalesce(sum(length(cell)), 0)::BIGINT END AS text_length
FROM declared LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name
