SELECT id AS user_subscription_id,
       user_id,
       row_number() OVER by_start AS position,
       row_number() OVER by_start = 1 AS is_first,
       lead(id) OVER by_start IS NULL AS is_last,
       lead(start_date) OVER by_start AS next_sub,
       floor(date_diff('microsecond', start_date, next_sub) / 2629746e6)::BIGINT AS months_to_next,
       CASE WHEN is_first OR months_to_next > 2 THEN 'new' ELSE 'renew' END AS subscription_type,
       lead(cancelled_at) OVER by_end AS next_cancelled_at,
       floor(date_diff('microsecond', start_date, end_date) / 86400e6)::BIGINT AS period_days,
       abs(date_diff('microsecond', start_date, cancelled_at)) // 86400000000 AS canceldays
FROM user_subscriptions
WINDOW by_start AS (PARTITION BY user_id ORDER BY start_date NULLS LAST, id),
       by_end AS (PARTITION BY user_id ORDER BY end_date NULLS LAST, start_date NULLS LAST, id)
