-- uses: scoring_backfill
-- The rows of each day's risk report, without the columns that come from the model.
SELECT user_subscription_id, remaining_days_sub, strftime(as_of, '%Y-%-m-%-d') AS date,
       cancelled_at,
       CASE WHEN actual_Y = 'renew' AND DATE '2024-06-30' < as_of + remaining_days_sub::INT
            THEN 'InProgress' ELSE actual_Y END AS actual_Y
FROM scoring_backfill
WHERE remaining_days_sub BETWEEN 5 AND 15
