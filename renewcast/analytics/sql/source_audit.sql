WITH sizes(table_name, row_count, distinct_rows) AS (
    SELECT 'subscriptions', count(*), count(DISTINCT t) FROM subscriptions t
    UNION ALL SELECT 'user_subscriptions', count(*), count(DISTINCT t) FROM user_subscriptions t
    UNION ALL SELECT 'meal_orders', count(*), count(DISTINCT t) FROM meal_orders t
    UNION ALL SELECT 'order_details', count(*), count(DISTINCT t) FROM order_details t
    UNION ALL SELECT 'order_issue', count(*), count(DISTINCT t) FROM order_issue t
    UNION ALL SELECT 'meal_ratings', count(*), count(DISTINCT t) FROM meal_ratings t
    UNION ALL SELECT 'order_histories', count(*), count(DISTINCT t) FROM order_histories t
), foreign_keys(table_name, id) AS (
    SELECT 'user_subscriptions', subscription_id FROM user_subscriptions
    UNION ALL SELECT 'meal_orders', user_subscription_id FROM meal_orders
    UNION ALL SELECT 'order_details', order_id FROM order_details
    UNION ALL SELECT 'order_issue', order_id FROM order_issue
    UNION ALL SELECT 'meal_ratings', order_id FROM meal_ratings
    UNION ALL SELECT 'order_histories', order_id FROM order_histories
), parents(table_name, id) AS (
    SELECT 'user_subscriptions', id FROM subscriptions
    UNION ALL SELECT 'meal_orders', id FROM user_subscriptions
    UNION ALL SELECT unnest(['order_details', 'order_issue', 'meal_ratings', 'order_histories']), id
    FROM meal_orders
), links AS (
    SELECT table_name,
           (SELECT count(*) FROM foreign_keys k WHERE k.table_name = s.table_name AND id IS NULL)
               AS null_refs,
           (SELECT count(k.id) FROM foreign_keys k ANTI JOIN parents USING (table_name, id)
            WHERE k.table_name = s.table_name) AS orphan_refs,
           (SELECT count(*) FROM parents p ANTI JOIN foreign_keys USING (table_name, id)
            WHERE p.table_name = s.table_name) AS childless_parents,
           (SELECT coalesce(max(n), 0)
            FROM (SELECT table_name, count(id) AS n FROM foreign_keys GROUP BY table_name, id) k
            WHERE k.table_name = s.table_name) AS max_rows_per_ref
    FROM sizes s
    WHERE table_name <> 'subscriptions'
)
SELECT table_name, row_count, row_count - distinct_rows AS repeated_rows,
       links.* EXCLUDE (table_name)
FROM sizes LEFT JOIN links USING (table_name)
