WITH lags AS (
    SELECT kind, min(created_at::DATE - schedule_on::DATE)::INT AS lag_days
    FROM (SELECT 'rating' AS kind, order_id, created_at FROM meal_ratings
          WHERE rating <> -1 AND NOT isnan(rating)
          UNION ALL SELECT 'issue', order_id, created_at FROM order_issue
          WHERE issue_id IS NOT NULL)
    JOIN meal_orders ON id = order_id
    GROUP BY kind, order_id
)
SELECT kind, lag_days, count(*) AS order_count,
       sum(count(*)) OVER (PARTITION BY kind ORDER BY lag_days)
           / sum(count(*)) OVER (PARTITION BY kind) AS cumulative_share
FROM lags
WHERE lag_days IS NOT NULL
GROUP BY kind, lag_days
