SELECT order_id, status AS history_status, expected_time, created_at,
       date_diff('microsecond', created_at, expected_time) / 60e6 AS diff
FROM order_histories
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY status DESC NULLS LAST, created_at NULLS LAST, expected_time NULLS LAST) = 1
