-- uses: order_facts
-- Every order's facts, its weights, and what it would say as the last order of its subscription.
SELECT f.*,
       history_status IS DISTINCT FROM 5 AS last_failed_order,
       expected_time IS NOT NULL AND coalesce(top.diff BETWEEN -15 AND 15, true) AS last_order_OTIF,
       issue_id IS NOT NULL AS last_order_issue,
       greatest(detail_rows, 1) AS d,
       greatest(rating_rows, 1) AS r,
       greatest(issue_rows, 1) AS i
FROM order_facts f LEFT JOIN top_status_history top USING (order_id)
