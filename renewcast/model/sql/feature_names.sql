SELECT unnest(['last_failed_order', 'last_order_OTIF', 'last_order_issue', 'subscription_type',
               'delivered_orders', 'avg_rating', 'total_order_issues', 'payment_declined_orders',
               'total_cancel', 'no_order_days', 'otif_late']) AS feature,
       true AS is_input
UNION ALL
SELECT unnest(['last_order_rating', 'saving', 'remaining_days_sub', 'order_cancel', 'payment_fail',
               'issue_count']),
       false
