SELECT u.id AS user_subscription_id, user_id, subscription_id, start_date, end_date, cancelled_at,
       fee,
       CASE WHEN row_number() OVER by_start = 1
              OR date_diff('microsecond', start_date, lead(start_date) OVER by_start)
                 >= 3 * 2629746000000
            THEN 'new' ELSE 'renew' END AS subscription_type,
       coalesce(lead(u.id) OVER by_start IS NULL AND cancelled_at IS NULL
                AND end_date + INTERVAL 11 DAY <= TIMESTAMP '2024-06-30', false) AS lapsed,
       CASE WHEN cancelled_at IS NOT NULL
              OR lead(cancelled_at) OVER by_end < end_date + INTERVAL 10 DAY THEN 'cancel'
            WHEN lapsed THEN 'other'
            ELSE 'renew' END AS actual_Y
FROM user_subscriptions u
JOIN subscriptions p ON p.id = subscription_id
WHERE promo_id IS NULL AND is_trial = 0 AND subscription_id IN (2, 6)
WINDOW by_start AS (PARTITION BY user_id ORDER BY start_date NULLS LAST, u.id),
       by_end AS (PARTITION BY user_id ORDER BY end_date NULLS LAST, start_date NULLS LAST, u.id)
