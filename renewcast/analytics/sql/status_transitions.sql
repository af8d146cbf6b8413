WITH steps AS (
    SELECT order_id, status AS from_status, lead(status) OVER in_time AS to_status,
           date_diff('microsecond', created_at, lead(created_at) OVER in_time) / 60e6 AS minutes
    FROM (SELECT DISTINCT order_id, status, created_at FROM order_histories
          WHERE status IS NOT NULL AND created_at IS NOT NULL)
    WINDOW in_time AS (PARTITION BY order_id ORDER BY created_at, status)
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT order_id) AS order_count,
       median(minutes) AS median_minutes, max(minutes) AS max_minutes
FROM steps
WHERE to_status IS NOT NULL
GROUP BY from_status, to_status
