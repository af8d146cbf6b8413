-- uses: order_facts
SELECT *,
       order_id IN (
           SELECT order_id FROM order_issue WHERE created_at >= TIMESTAMP '2024-06-01'
           UNION SELECT order_id FROM meal_ratings WHERE created_at >= TIMESTAMP '2024-06-01'
           UNION SELECT order_id FROM order_histories WHERE created_at >= TIMESTAMP '2024-06-01'
       ) AS touched
FROM order_facts
