-- uses: training_features
SELECT coalesce(subscription_type, 'all') AS subscription_type,
       coalesce(last_failed_order::VARCHAR, 'all') AS last_failed_order,
       coalesce(last_order_OTIF::VARCHAR, 'all') AS last_order_OTIF,
       coalesce(last_order_issue::VARCHAR, 'all') AS last_order_issue,
       count(*) AS subscription_count,
       count(*) FILTER (actual_Y = 'cancel') AS cancelled,
       cancelled / subscription_count AS cancel_rate,
       cancel_rate / (SELECT nullif(avg((actual_Y = 'cancel')::INT), 0) FROM training_features)
           AS lift
FROM training_features t
GROUP BY CUBE (t.subscription_type, t.last_failed_order, t.last_order_OTIF, t.last_order_issue)
HAVING count(*) > 0
