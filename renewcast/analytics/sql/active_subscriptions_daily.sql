-- uses: paid_periods
WITH calendar AS (
    SELECT unnest(generate_series(min(start_date)::DATE, DATE '2024-06-30', INTERVAL 1 DAY))::DATE
               AS active_date
    FROM paid_periods
)
SELECT active_date, count(id) AS active_periods, count(DISTINCT user_id) AS active_users,
       count(*) FILTER (start_date::DATE = active_date) AS starting_periods,
       count(*) FILTER (end_date::DATE = active_date) AS ending_periods
FROM calendar LEFT JOIN paid_periods ON active_date BETWEEN start_date::DATE AND end_date::DATE
GROUP BY active_date
