-- uses: top_status_history
WITH days AS (
    SELECT expected_time::DATE AS delivery_date, count(*) AS deliveries,
           count(*) FILTER (diff > 15) AS too_early,
           count(*) FILTER (diff < -15) AS too_late,
           count(*) FILTER (abs(diff) <= 15) / count(*) AS on_time_rate,
           avg(abs(diff)) AS mean_abs_minutes
    FROM top_status_history
    WHERE history_status = 5 AND diff IS NOT NULL
    GROUP BY delivery_date
)
SELECT *,
       (SELECT sum(deliveries - too_early - too_late) / sum(deliveries) FROM days w
        WHERE w.delivery_date BETWEEN d.delivery_date - 6 AND d.delivery_date) AS on_time_rate_7d
FROM days d
