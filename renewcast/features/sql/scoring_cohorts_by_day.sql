-- The scoring cohort, formed anew for every day that another statement asks about.
WITH paid AS (
    SELECT *,
           CASE WHEN row_number() OVER by_start = 1
                  OR date_diff('microsecond', start_date, lead(start_date) OVER by_start)
                     >= 3 * 2629746000000
                THEN 'new' ELSE 'renew' END AS subscription_type
    FROM user_subscriptions
    WHERE is_trial = 0
    WINDOW by_start AS (PARTITION BY user_id ORDER BY start_date NULLS LAST, id)
), on_each_day AS (
    SELECT paid.*, fee,
           unnest(list_append(
               generate_series(TIMESTAMP '2024-06-01', TIMESTAMP '2024-06-30', INTERVAL 1 DAY),
               TIMESTAMP '2024-04-30')) AS as_of
    FROM paid JOIN subscriptions p ON p.id = subscription_id
    WHERE subscription_id = 2
), labelled AS (
    SELECT as_of, id AS user_subscription_id, user_id, subscription_id, start_date, end_date,
           cancelled_at, fee, subscription_type,
           CASE WHEN cancelled_at IS NOT NULL
                  OR lead(cancelled_at) OVER by_end < end_date + INTERVAL 5 DAY THEN 'cancel'
                WHEN lead(id) OVER by_start IS NULL
                 AND end_date + INTERVAL 11 DAY <= TIMESTAMP '2024-06-30' THEN 'other'
                ELSE 'renew' END AS actual_Y
    FROM on_each_day
    WHERE end_date >= as_of
    WINDOW by_start AS (PARTITION BY as_of, user_id ORDER BY start_date NULLS LAST, id),
           by_end AS (PARTITION BY as_of, user_id ORDER BY end_date, start_date NULLS LAST, id)
)
SELECT *
FROM labelled
WHERE actual_Y <> 'other'
  AND (abs(date_diff('microsecond', start_date, cancelled_at)) < 4 * 86400000000) IS NOT TRUE
  AND (end_date >= start_date + INTERVAL 32 DAY) IS NOT TRUE
