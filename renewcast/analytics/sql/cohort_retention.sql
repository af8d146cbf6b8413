-- uses: paid_periods
WITH begun AS (
    SELECT *, date_trunc('month', min(start_date) OVER (PARTITION BY user_id))::DATE AS cohort_month
    FROM paid_periods
    WHERE start_date <= TIMESTAMP '2024-06-30'
), grid AS (
    SELECT cohort_month, count(DISTINCT user_id) AS cohort_users,
           unnest(generate_series(0, date_diff('month', cohort_month, DATE '2024-06-01')))::INT
               AS month_no
    FROM begun
    GROUP BY cohort_month
)
SELECT g.cohort_month, month_no, cohort_users, count(DISTINCT user_id) AS active_users,
       active_users / cohort_users AS retention
FROM grid g
LEFT JOIN begun b ON b.cohort_month = g.cohort_month
 AND month_no BETWEEN date_diff('month', b.cohort_month, start_date::DATE)
                  AND date_diff('month', b.cohort_month, end_date::DATE)
GROUP BY g.cohort_month, month_no, cohort_users
