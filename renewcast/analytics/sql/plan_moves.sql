-- uses: paid_periods
-- How many periods of each state are closed, by the state they move to; null stands for leaving.
WITH numbered AS (
    SELECT subscription_id, fee, end_date,
           least(row_number() OVER by_start, 12)::INT AS tenure,
           end_date + INTERVAL 11 DAY <= TIMESTAMP '2024-06-30' AS is_closed,
           CASE WHEN lead(start_date) OVER by_start < end_date + INTERVAL 11 DAY
                THEN lead(subscription_id) OVER by_start END AS next_plan
    FROM paid_periods u JOIN subscriptions p ON p.id = subscription_id
    WINDOW by_start AS (PARTITION BY user_id ORDER BY start_date, u.id)
)
SELECT subscription_id, tenure, fee, next_plan, least(tenure + 1, 12) AS next_tenure,
       count(*) FILTER (is_closed) AS periods
FROM numbered
GROUP BY ALL
