WITH logged AS (
    SELECT order_id, max(status) OVER of_order AS history_status, status AS latest_status,
           count(*) OVER of_order AS n
    FROM order_histories
    WINDOW of_order AS (PARTITION BY order_id)
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY created_at DESC NULLS LAST, status DESC NULLS LAST) = 1
)
SELECT id AS order_id, status, history_status, latest_status, coalesce(n, 0) AS history_rows
FROM meal_orders LEFT JOIN logged ON order_id = id
WHERE n IS NULL OR status IS DISTINCT FROM history_status OR status IS DISTINCT FROM latest_status
