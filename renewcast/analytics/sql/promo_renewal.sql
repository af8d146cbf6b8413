-- uses: paid_periods
WITH followed AS (
    SELECT *, lead(start_date) OVER (PARTITION BY user_id ORDER BY start_date, id) AS next_start
    FROM paid_periods
), rates AS (
    SELECT promo_id, count(*) AS period_count, count(cancelled_at) AS cancelled_periods,
           count(*) FILTER (next_start < end_date + INTERVAL 11 DAY) AS continued_periods,
           continued_periods / period_count AS renewal_rate
    FROM followed
    WHERE end_date + INTERVAL 11 DAY <= TIMESTAMP '2024-06-30'
    GROUP BY promo_id
)
SELECT *, (SELECT renewal_rate FROM rates WHERE promo_id IS NULL) AS baseline_rate
FROM rates
WHERE promo_id IS NOT NULL
