-- uses: paid_periods
WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', min(start_date)), TIMESTAMP '2024-06-01',
                                  INTERVAL 1 MONTH))::DATE AS month_start
    FROM paid_periods
), present AS (
    SELECT month_start, user_id, max(fee) AS fee,
           month_start = min(month_start) OVER (PARTITION BY user_id) AS is_first
    FROM months
    JOIN paid_periods ON month_start BETWEEN start_date::DATE AND end_date::DATE
    JOIN subscriptions p ON p.id = subscription_id
    GROUP BY month_start, user_id
), compared AS (
    SELECT month_start, user_id, fee, is_first, old_fee
    FROM present
    FULL JOIN (SELECT (month_start + INTERVAL 1 MONTH)::DATE AS month_start, user_id, fee AS old_fee
               FROM present) USING (month_start, user_id)
), summed AS (
    SELECT month_start,
           sum(old_fee) AS opening_fees,
           sum(fee) FILTER (is_first) AS new_fees,
           sum(fee) FILTER (NOT is_first AND old_fee IS NULL) AS returned_fees,
           sum(fee - old_fee) FILTER (fee > old_fee) AS upgrade_fees,
           sum(old_fee - fee) FILTER (fee < old_fee) AS downgrade_fees,
           sum(old_fee) FILTER (fee IS NULL) AS lost_fees,
           sum(fee) AS closing_fees
    FROM months LEFT JOIN compared USING (month_start)
    WHERE month_start >= (SELECT min(month_start) FROM present)
    GROUP BY month_start
)
SELECT month_start, coalesce(COLUMNS('.*_fees'), 0)::DECIMAL(22, 2) FROM summed
